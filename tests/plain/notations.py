"""Parsers for numbers, timestamps and durations. Malformed input raises one of ``PARSE_ERRORS``."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

PARSE_ERRORS = (ValueError, LookupError, ArithmeticError)

EPOCH = datetime(1970, 1, 1)


def require(condition):
    if not condition:
        raise ValueError
    return condition


def require_fullmatch(pattern, text):
    return require(re.fullmatch(pattern, text, re.ASCII))


def strip(text):
    return text.strip(" \t\n\r\v\f")


def value(text):
    return None if text is None or text.lower() in ("", "none", "null") else text


def check_int_range(number, bits=64):
    require(-(2 ** (bits - 1)) <= number < 2 ** (bits - 1))
    return number


def integer(text, bits=64):
    return check_int_range(int(require_fullmatch(r"[+-]?\d+", text)[0]), bits)


def small_integer(text):
    return integer(text, 32)


def parse_number(text):
    return float(require_fullmatch(r"[+-]?\d+(\.\d+)?", text)[0])


def level(text):
    parse_number(text)
    rounded = Decimal(text).quantize(Decimal("0.001"), ROUND_HALF_UP)
    require(abs(rounded) < 10**7)
    return rounded


def round_half_up(number):
    return check_int_range(int(Decimal(number).to_integral_value(ROUND_HALF_UP)))


def from_epoch(seconds):
    return EPOCH + timedelta(seconds=seconds)


def clock(text):
    if "." in text:
        minutes, seconds = require_fullmatch(r"(\d+):(\d+\.\d+)", text).groups()
        return check_int_range(int(minutes) * 60 + round_half_up(seconds))
    parts = require_fullmatch(r"(?:(\d+)-)?(\d+):(\d+):(\d+)", text).groups(0)
    days, hours, minutes, seconds = map(int, parts)
    return check_int_range(((days * 24 + hours) * 60 + minutes) * 60 + seconds)


def parse_naive_timestamp(text):
    return datetime.fromisoformat(
        require_fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", text)[0]
    )


def iso_time(text):
    pattern = (
        r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d|\d{8}T\d{6})(?:[.,]\d+)?(Z|[+-]\d\d:\d\d)?"
    )
    aware_dt = datetime.fromisoformat(
        "".join(require_fullmatch(pattern, text).groups("Z"))
    )
    return aware_dt.replace(tzinfo=None) - aware_dt.utcoffset()


def iso_duration(text):
    date_part, time_part = require_fullmatch(
        r"P((?:\d+Y)?(?:\d+M)?(?:\d+W)?(?:\d+D)?)(?:T((?:\d+H)?(?:\d+M)?(?:\d+(?:[.,]\d+)?S)?))?",
        text,
    ).groups("")
    parts_with_units = (
        (date_part, {"Y": 365 * 86400, "M": 365 * 7200, "W": 7 * 86400, "D": 86400}),
        (time_part.replace(",", "."), {"H": 3600, "M": 60, "S": 1}),
    )
    return check_int_range(
        sum(
            round_half_up(count) * seconds_per_unit[unit]
            for part, seconds_per_unit in parts_with_units
            for count, unit in re.findall(r"([\d.]+)(\D)", part)
        )
    )


def parse_vo_fields(fqan):
    path = None if fqan is None else fqan.split(";")[0]
    if path is None or not path.startswith("/"):
        return {"vo": path, "vo_group": None, "vo_role": None}
    segments = path.split("/")[1:]
    role_indices = [
        i for i, segment in enumerate(segments) if segment.lower().startswith("role=")
    ]
    group_segments = segments[: role_indices[0]] if role_indices else segments
    return {
        "vo": segments[0],
        "vo_group": "".join(f"/{segment}" for segment in group_segments if segment),
        "vo_role": segments[role_indices[0]] if role_indices else "None",
    }
