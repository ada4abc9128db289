"""The hit feed as a star schema: a fact table of hits, with host, page and device dimensions.

Hosts and pages are keyed by a 128-bit digest of their text.  Such a key needs no lookup
and no shared counter: any date can be loaded alone and gets the same keys again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from tidemark.functions.dates import in_days
from tidemark.operators.facts import equal_rows_together
from tidemark.operators.upkeep import assert_unique, read_snapshot, upsert, write_period, write_snapshot
from tidemark.plans.common import feed, out_path, read_partition
from tidemark.sources.tables import SCHEMAS

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_hit, _device = ({f.name: f for f in SCHEMAS[name]} for name in ("web_events", "devices"))
_key = lambda name: StructField(name, BinaryType())
_part = StructField("dimension", StringType())
ATTRIBUTES = ("browser_type", "browser_version_major", "os_type", "device_type")

FACT = StructType(
    [StructField("date", DateType()), *[_hit[c] for c in ("event_time", "received_at", "user_id", "referrer", "device_id")], _key("host_key"), _key("page_key")]
)
#: Each dimension's columns, its key first.  The largest come first, so that joined texts do not travel with the facts.
DIMENSIONS = {
    "page": StructType([_key("page_key"), StructField("page", StringType()), _part]),
    "device": StructType([_hit["device_id"], *[_device[c] for c in ATTRIBUTES], _part]),
    "host": StructType([_key("host_key"), StructField("host_name", StringType()), _part]),
}


class MissingMember(ValueError):
    """The fact table holds keys that a dimension lacks."""


def host_name(host: Column) -> Column:
    """One spelling per host: A-Z in lower case, without one trailing dot."""
    lower = F.translate(host, UPPER, LOWER)
    return F.when(lower.endswith("."), F.left(lower, F.length(lower) - 1)).otherwise(lower)


def page_of(url: Column) -> Column:
    """The url before its query and fragment."""
    return F.regexp_extract(url, r"^[^?#]*", 0)


def _digest(text: Column | str) -> Column:
    return F.unhex(F.md5(text))


def fact_rows(hits: DataFrame) -> DataFrame:
    """The hits without repeated deliveries, with the keys of their dimensions.

    Each task holds a range of time.  Within a date, hits of a host and user lie
    together, so that equal values compress well here and in later shuffles.
    """
    hits = equal_rows_together(hits, "event_time", "received_at", "url").distinct()
    keys = {"host_key": _digest(host_name(F.col("host"))), "page_key": _digest(page_of(F.col("url")))}
    rows = hits.withColumns({"date": F.to_date("event_time")} | keys).select(*FACT.fieldNames())
    return rows.sortWithinPartitions("date", "host_key", "user_id", "event_time")


def dimension_members(hits: DataFrame, devices: DataFrame, name: str) -> DataFrame:
    """One row per host, page or device of the hits.  Texts get their keys after they are reduced to distinct ones."""
    if name == "device":
        return hits.where("device_id IS NOT NULL").select("device_id").distinct().join(first_registrations(devices), "device_id", "left")
    key, text = DIMENSIONS[name].fieldNames()[:2]
    value = host_name(F.col("host")) if name == "host" else page_of(F.col("url"))
    return hits.select(value.alias(text)).where(F.col(text).isNotNull()).distinct().select(_digest(text).alias(key), text)


def first_registrations(devices: DataFrame) -> DataFrame:
    """One row per registered device: the registration that sorts first by its attributes, NULL last."""
    order = F.struct(*[c for name in ATTRIBUTES for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    first = devices.where("device_id IS NOT NULL").groupBy("device_id").agg(F.min(order).alias("first"))
    return first.select("device_id", *[f"first.{name}" for name in ATTRIBUTES])


def web_star_load(spark: SparkSession, tables: str, out_dir: str | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Write the dimensions and the fact table, check them, and return the facts with their dimensions.

    Below ``out_dir``: ``facts/`` by date, and ``dimensions/`` with one folder each.
    ``dates`` loads only those days: their partitions are replaced, the others kept, and
    new hosts, pages and devices join those already known, and
    devices take their present attributes.  A device that was
    never registered is a member without attributes.
    """
    root = out_path(spark, out_dir, "web_star")
    facts, dimensions = f"{root}/facts", f"{root}/dimensions"
    hits = feed(spark, tables, "web_events").where("event_time IS NOT NULL")
    if dates is not None:
        hits = hits.where(reduce(or_, [in_days("event_time", day, day) for day in dates], F.lit(False)))

    for name, schema in DIMENSIONS.items():
        members = dimension_members(hits, feed(spark, tables, "devices"), name)
        if dates is not None:
            known = read_partition(spark, dimensions, "dimension", name, schema).drop("dimension")
            members = upsert(known, members, schema.fieldNames()[0], check_keys=False)
        write_period(members, dimensions, "dimension", name)
    if dates is None:
        write_snapshot(fact_rows(hits), facts, "date", rebalance=False, whole=True)
    for day in dates or []:
        write_period(fact_rows(hits.where(in_days("event_time", day, day))), facts, "date", day)

    joined = fact = read_snapshot(spark, facts, FACT)
    for name, schema in DIMENSIONS.items():
        members, key = read_partition(spark, dimensions, "dimension", name, schema).drop("dimension"), schema.fieldNames()[0]
        assert_unique(members, key, f"dimension {name}")
        unknown = fact.select(key).where(F.col(key).isNotNull()).distinct().join(members, key, "left_anti")
        if not unknown.isEmpty():
            raise MissingMember(f"facts hold a {key} that the dimension {name} lacks")
        joined = joined.join(members, key, "left")
    return joined.select("date", "event_time", "received_at", "user_id", "host_name", "page", "referrer", "device_id", *ATTRIBUTES)
