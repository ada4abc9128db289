"""The star schema of the hit feed: keys, reloaded dates and odd spellings, on hits made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from compare import spark_rows
from tidemark.plans.star import DIMENSIONS, fact_rows, web_star_load
from tidemark.sources.tables import SCHEMAS

DAY = dt.datetime(2023, 1, 5, 12)
NEXT = DAY + dt.timedelta(days=1)


def make_feeds(spark, folder, hits):
    number = lambda n: None if n is None else Decimal(n)
    rows = [(url, None, number(1), number(device), host, at, at) for url, device, host, at in hits]
    spark.createDataFrame(rows, SCHEMAS["web_events"]).write.parquet(f"{folder}/web_events.parquet")
    devices = [(number(7), *rest) for rest in ((None, 3, "a", "b"), ("x", 9, "a", "b"), ("x", 9, "a", None))]
    spark.createDataFrame(devices, SCHEMAS["devices"]).write.parquet(f"{folder}/devices.parquet")
    return folder


def test_spellings_meet_and_the_first_registration_counts(spark, scratch):
    hits = [("/a?x=1", 7, "WWW.Site.", DAY), ("/a#top", 8, "www.site", DAY), ("/a#top", 8, "www.site", DAY), ("?", None, None, DAY), ("/b", 7, "www.site..", NEXT)]
    rows = web_star_load(spark, make_feeds(spark, f"{scratch}/feeds", hits), f"{scratch}/star").collect()
    found = sorted(((r["host_name"], r["page"], r["browser_type"], r["device_type"]) for r in rows), key=str)
    assert found == sorted([("www.site", "/a", "x", "b"), ("www.site", "/a", None, None), (None, "", None, None), ("www.site.", "/b", "x", "b")], key=str)
    counts = {name: spark.read.parquet(f"{scratch}/star/dimensions/dimension={name}").count() for name in DIMENSIONS}
    assert counts == {"host": 2, "page": 3, "device": 2}


def test_a_date_loaded_again_replaces_only_its_partition(spark, scratch):
    before = make_feeds(spark, f"{scratch}/before", [("/a", 7, "one", DAY), ("/b", 7, "one", NEXT)])
    after = make_feeds(spark, f"{scratch}/after", [("/a", 7, "one", DAY), ("/c", 9, "two", NEXT), ("/d", 9, "two", NEXT)])
    star = f"{scratch}/star"
    web_star_load(spark, before, star)
    kept = glob.glob(f"{star}/facts/date=2023-01-05/*.parquet")
    rows = web_star_load(spark, after, star, dates=[NEXT.date()])
    assert spark_rows(rows) == spark_rows(web_star_load(spark, after, f"{scratch}/whole"))
    assert kept and glob.glob(f"{star}/facts/date=2023-01-05/*.parquet") == kept
    assert rows.where(F.col("host_name") == "two").count() == 2


def test_facts_are_shuffled_once_before_they_are_written(spark, scratch):
    hits = spark.read.schema(SCHEMAS["web_events"]).parquet(make_feeds(spark, scratch, [("/a", 7, "one", DAY), ("/a", 7, "one", DAY), ("/b", 7, "one", NEXT)]) + "/web_events.parquet")
    rows = fact_rows(hits)
    assert rows.count() == 2
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
