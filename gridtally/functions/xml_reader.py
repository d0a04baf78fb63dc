"""Extract values from XML documents.

Spark's ``from_xml`` requires every element at a fixed depth and is not namespace-aware, and
``xpath`` fails the task on malformed XML. A small Arrow UDF therefore parses each document and
extracts the requested strings. Casting and validation are left to built-in expressions.
"""

import sys
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_TYPE = pa.struct({"label": pa.string(), "text": pa.string()})
_RECORD_TYPE = pa.struct(
    {"values": pa.list_(pa.string()), "entries": pa.list_(_ENTRY_TYPE)}
)
_DOCUMENT_TYPE = pa.struct(
    {"error": pa.string(), "namespace": pa.string(), "records": pa.list_(_RECORD_TYPE)}
)


class FieldSelector(NamedTuple):
    """Selects the text (or ``attribute``, if set) of the first matching ``element`` in a record.

    If ``where`` is set, an element matches only when the attribute it names has a value in
    ``among``. If nothing matches, ``or_any`` falls back to the first element with that tag.
    """

    element: str
    attribute: str | None = None
    where: str | None = None
    among: tuple[str, ...] = ()
    or_any: bool = False


class XmlRecordSpec(NamedTuple):
    """The fields to extract from each record ``element``, at any depth in a document.

    Names inside a record are looked up in each of the ``namespaces`` in order; the record element
    itself uses the first. ``entries`` selects a repeated element and its label attribute.
    """

    element: str
    picks: Sequence[FieldSelector]
    entries: FieldSelector | None = None
    namespaces: tuple[str, ...] = ("",)


def read_xml(text: Column | str, specs: Iterable[XmlRecordSpec]) -> Column:
    """Parse a document into ``struct<error, namespace, records>``. Null input returns null.

    The root element's ``namespace`` selects the spec; a spec without a namespace matches any root
    and ignores element namespaces. Each record has ``values`` (one per selector, null if not
    found) and ``entries`` as ``struct<label, text>``. If the XML is not well-formed, only
    ``error`` is set.
    """
    specs_by_namespace = {spec.namespaces[0]: spec for spec in specs}

    def read_documents(texts: pa.Array) -> pa.Array:
        documents = (
            _read_document(body, specs_by_namespace) for body in texts.to_pylist()
        )
        return pa.array(documents, _DOCUMENT_TYPE, size=len(texts))

    return arrow_udf(read_documents, from_arrow_type(_DOCUMENT_TYPE))(text)


def _read_document(
    text: str | None, specs_by_namespace: dict[str, XmlRecordSpec]
) -> dict | None:
    if text is None:
        return None
    try:
        root = ElementTree.fromstring(text)
    except (ElementTree.ParseError, ValueError) as error:
        return {"error": str(error)}
    namespace = root.tag.rpartition("}")[0].removeprefix("{")
    spec = specs_by_namespace.get(namespace) or specs_by_namespace.get("")
    return {
        "namespace": namespace,
        "records": _read_records(root, spec) if spec else [],
    }


def _read_records(root: Element, spec: XmlRecordSpec) -> list[dict]:
    prefixes = [
        f"{{{namespace}}}" if namespace else "" for namespace in spec.namespaces
    ]
    if prefixes == [""]:
        for node in root.iter():
            node.tag = node.tag.rpartition("}")[2]

    def get_attribute(node: Element, name: str) -> str | None:
        for prefix in prefixes:
            if (value := node.get(prefix + name)) is not None:
                return value
        return None

    def extract_value(record: Element, selector: FieldSelector) -> str | None:
        for prefix in prefixes:
            for node in record.iter(prefix + selector.element):
                if (
                    not selector.where
                    or get_attribute(node, selector.where) in selector.among
                ):
                    return (
                        get_attribute(node, selector.attribute)
                        if selector.attribute
                        else _get_direct_text(node)
                    )
        return (
            extract_value(record, FieldSelector(selector.element, selector.attribute))
            if selector.or_any
            else None
        )

    def extract_entries(
        record: Element, selector: FieldSelector
    ) -> list[tuple[str | None, str]]:
        nodes = record.iter(prefixes[0] + selector.element)
        return [
            (get_attribute(node, selector.attribute), _get_direct_text(node))
            for node in nodes
        ]

    return [
        {
            "values": [extract_value(record, selector) for selector in spec.picks],
            "entries": extract_entries(record, spec.entries) if spec.entries else None,
        }
        for record in root.iter(prefixes[0] + spec.element)
    ]


def _get_direct_text(node: Element) -> str:
    text = node.text or ""
    return text + "".join(child.tail or "" for child in node) if len(node) else text
