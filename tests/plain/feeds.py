"""Reference implementation of site feed parsing: host multipliers, ratings and trusted DNs."""

from collections import Counter, defaultdict
from contextlib import suppress
from decimal import Decimal
from xml.etree import ElementTree

from tests.plain import notations as n


def parse_host_multipliers(feeds):
    """Return multipliers by site, host and resource from each site's latest qhost feed."""
    latest_by_site = {
        feed["site"]: feed["body"] for feed in _filter_site_feeds(feeds, "qhost")
    }
    multipliers = defaultdict(lambda: defaultdict(dict))
    for site, body in latest_by_site.items():
        for host in _find_elements(body, "host"):
            for resource in (
                host.iterfind(".//{*}resourcevalue") if "name" in host.attrib else ()
            ):
                if resource.get("name") in ("cputmult", "wallmult"):
                    with suppress(*n.PARSE_ERRORS):
                        factor = n.parse_number(n.strip(resource.text or ""))
                        multipliers[site][host.get("name")][
                            resource.get("name")
                        ] = factor
    return multipliers


def parse_directory_ratings(feeds):
    """Return ``(si2k, source)`` keyed by site, poll time and gateway."""
    ratings = {}
    cluster_gateways = defaultdict(list)
    for poll_key, entry in _parse_entries(feeds, "cluster"):
        for name in entry["GlueClusterName"][:1]:
            cluster_gateways[poll_key, name] += _values_after_prefix(
                "GlueCEUniqueID=", entry["GlueForeignKey"]
            )
    for poll_key, entry in reversed(_parse_entries(feeds, "subcluster")):
        with suppress(*n.PARSE_ERRORS):
            si2k = n.level(entry["GlueHostBenchmarkSI00"][0])
            for ce in cluster_gateways[
                poll_key, entry["GlueChunkKey"][0].split("=", 1)[1]
            ]:
                ratings[(*poll_key, ce)] = si2k, "subcluster"
    for poll_key, entry in _parse_entries(feeds, "ce"):
        for text in _values_after_prefix(
            "CPUScalingReferenceSI00=", entry["GlueCECapability"]
        ):
            with suppress(*n.PARSE_ERRORS):
                ratings[(*poll_key, entry["GlueCEUniqueID"][0])] = (
                    n.level(text),
                    "capability",
                )
    return ratings


def update_history(history, feeds):
    rows = [
        {**row, "service_level_type": row["service_level_type"].upper()}
        for row in history
    ]
    directory_ratings = {
        (polled_at, site, ce, "SI2K"): si2k
        for (site, polled_at, ce), (si2k, _) in parse_directory_ratings(feeds).items()
    }
    observed = (
        _parse_settings(feeds, "manual_spec")
        | directory_ratings
        | _parse_settings(feeds, "local_spec")
    )
    by_series = defaultdict(list)
    for row in rows:
        by_series[row["site"], row["ce"], row["service_level_type"]].append(row)
    for (polled_at, site, ce, level_type), level in sorted(observed.items()):
        series = by_series[site, ce, level_type]
        open_rows = [row for row in series if row["stop_time"] is None]
        if open_rows:
            _, current_level = max(
                (row["start_time"], row["service_level"]) for row in open_rows
            )
            if abs(level - current_level) <= Decimal("0.001"):
                continue
        for row in open_rows:
            row["stop_time"] = polled_at
        period = {"start_time": polled_at if open_rows else n.EPOCH, "stop_time": None}
        rating = {"service_level_type": level_type, "service_level": level}
        series.append({"site": site, "ce": ce, **period, **rating})
    return [row for series in by_series.values() for row in series]


def count_trusted_dns(feeds):
    """Count the occurrences of each trusted distinguished name (DN)."""
    dns_by_kind = defaultdict(list)
    for feed in feeds:
        if feed["feed_kind"] == "registry":
            raw_dns = [
                element.text or "" for element in _find_elements(feed["body"], "HOSTDN")
            ]
        else:
            raw_dns = feed["body"].split("\n")
        dns_by_kind[feed["feed_kind"]] += map(n.strip, raw_dns)
    return Counter(
        dn
        for dn in dns_by_kind["registry"] + dns_by_kind["extra_dns"]
        if dn.startswith("/") and dn.count("/") >= 2 and ", " not in dn
        if dn not in dns_by_kind["banned_dns"]
    )


def _filter_site_feeds(feeds, kind):
    site_feeds = (
        feed for feed in feeds if feed["feed_kind"] == kind and feed["site"] is not None
    )
    return sorted(site_feeds, key=lambda feed: feed["feed_id"])


def _find_elements(body, local_name):
    try:
        nodes = ElementTree.fromstring(body).iter()
        return [node for node in nodes if node.tag.rpartition("}")[2] == local_name]
    except ElementTree.ParseError:
        return []


def _parse_entries(feeds, kind):
    entries = []
    for feed in _filter_site_feeds(feeds, kind):
        attributes = defaultdict(list)
        for line in feed["body"].split("\n"):
            name, _, text = line.partition(": ")
            attributes[name].append(text)
        entries.append(((feed["site"], feed["fetched_at"]), attributes))
    return entries


def _values_after_prefix(prefix, texts):
    return [text.removeprefix(prefix) for text in texts if text.startswith(prefix)]


def _parse_settings(feeds, kind):
    ratings = {}
    for feed in _filter_site_feeds(feeds, kind):
        with suppress(*n.PARSE_ERRORS):
            ce, level_type, text = feed["body"].split(",")
            ratings[feed["fetched_at"], feed["site"], ce, level_type.upper()] = n.level(
                text
            )
    return ratings
