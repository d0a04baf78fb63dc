"""Parsers for saved site feeds: scheduler host lists, LDAP entries, settings and DN lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    struct,
    upper,
    when,
)

from gridtally.functions.numbers import number
from gridtally.functions.text import substring_after, strip
from gridtally.functions.xml_reader import FieldSelector, XmlRecordSpec, read_xml
from gridtally.model.columns import SERVICE_LEVEL_TYPE
from gridtally.operators.dedup import first_per_key

POLL_KEY = ("site", "fetched_at")

_MULTIPLIER_NAMES = ("cputmult", "wallmult")

_HOST_SHAPE = XmlRecordSpec(
    "host",
    [FieldSelector("host", "name")],
    entries=FieldSelector("resourcevalue", "name"),
)
_HOST_DN_SHAPE = XmlRecordSpec("HOSTDN", [FieldSelector("HOSTDN")])


def ingest_host_multipliers(feeds: DataFrame) -> DataFrame:
    """Parse ``(site, host, cputmult, wallmult)`` from each site's latest saved ``qhost`` XML.

    If a multiplier has several numeric values, the last is used. Hosts with neither multiplier
    are dropped, as are all hosts in a malformed document.
    """
    latest_feeds = first_per_key(
        _filter_site_feeds(feeds, "qhost"), ["site"], desc("feed_id")
    )
    hosts = latest_feeds.select(
        "site",
        posexplode(read_xml("body", [_HOST_SHAPE])["records"]).alias(
            "host_no", "record"
        ),
    )
    multipliers = (
        hosts.selectExpr(
            "site",
            "record.values[0] AS host",
            "host_no",
            "posexplode(record.entries) AS (entry_no, entry)",
        )
        .withColumns(
            {"resource": col("entry.label"), "value": number(strip("entry.text"))}
        )
        .filter(col("resource").isin(*_MULTIPLIER_NAMES))
        .dropna(subset=["host", "value"])
    )
    indexed_value = struct("host_no", "entry_no", "value")
    return multipliers.groupBy("site", "host").agg(
        *(
            F.max(when(col("resource") == name, indexed_value))["value"].alias(name)
            for name in _MULTIPLIER_NAMES
        )
    )


def parse_gateway_capabilities(feeds: DataFrame) -> DataFrame:
    """Extract every Si2k value and its position from each gateway's LDAP entry."""
    si2k_values = _values("GlueCECapability", "CPUScalingReferenceSI00=")
    return (
        _filter_site_feeds(feeds, "ce")
        .select(
            *POLL_KEY,
            "feed_id",
            _first_value("GlueCEUniqueID").alias("ce"),
            posexplode(si2k_values).alias("position", "si2k"),
        )
        .withColumn("si2k", number("si2k", SERVICE_LEVEL_TYPE))
        .dropna(subset=["ce", "si2k"])
    )


def parse_subcluster_benchmarks(feeds: DataFrame) -> DataFrame:
    """Extract the Si2k value and parent cluster from each subcluster entry."""
    return (
        _filter_site_feeds(feeds, "subcluster")
        .select(
            *POLL_KEY,
            "feed_id",
            substring_after(_first_value("GlueChunkKey"), "=").alias("cluster"),
            number(_first_value("GlueHostBenchmarkSI00"), SERVICE_LEVEL_TYPE).alias(
                "si2k"
            ),
        )
        .dropna(subset=["cluster", "si2k"])
    )


def parse_cluster_gateways(feeds: DataFrame) -> DataFrame:
    """Explode each cluster entry into one row per gateway."""
    return _filter_site_feeds(feeds, "cluster").select(
        *POLL_KEY,
        _first_value("GlueClusterName").alias("cluster"),
        explode(_values("GlueForeignKey", "GlueCEUniqueID=")).alias("ce"),
    )


def parse_manual_ratings(feeds: DataFrame) -> DataFrame:
    """Parse manual ``name,type,level`` ratings. The level is null if a setting is invalid."""
    parts = split("body", ",")
    return _filter_site_feeds(feeds, "manual_spec", "local_spec").withColumns(
        {
            "ce": get(parts, 0),
            "service_level_type": upper(get(parts, 1)),
            "service_level": when(
                size(parts) == 3, number(get(parts, 2), SERVICE_LEVEL_TYPE)
            ),
        }
    )


def extract_distinguished_names(feeds: DataFrame) -> DataFrame:
    """Return ``(feed_id, feed_kind, dn, error)`` for each entry in registry pages and DN lists.

    DNs are trimmed but not validated. A registry page with malformed XML produces one row with
    ``error`` set.
    """
    pages = feeds.filter("feed_kind = 'registry'").select(
        "feed_id", "feed_kind", read_xml("body", [_HOST_DN_SHAPE]).alias("page")
    )
    registry_dns = pages.selectExpr(
        "feed_id",
        "feed_kind",
        "explode_outer(flatten(page.records.values)) AS dn",
        "page.error",
    )
    listed_dns = feeds.filter(col("feed_kind").isin("extra_dns", "banned_dns")).select(
        "feed_id", "feed_kind", explode(split("body", "\n")).alias("dn")
    )
    return registry_dns.unionByName(listed_dns, allowMissingColumns=True).withColumn(
        "dn", strip("dn")
    )


def _filter_site_feeds(feeds: DataFrame, *kinds: str) -> DataFrame:
    return feeds.filter(col("feed_kind").isin(*kinds) & isnotnull("site"))


def _values(attribute: str, prefix: str = "") -> Column:
    """Extract the text after ``prefix`` from each matching ``Attribute: value`` LDAP line."""
    return regexp_extract_all("body", lit(rf"(?md)^{attribute}: {prefix}([^\r\n]*)"))


def _first_value(attribute: str) -> Column:
    return get(_values(attribute), 0)
