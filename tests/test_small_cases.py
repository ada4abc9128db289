"""Hand-computed cases for the operators, on rows built here."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.clock import clock_minutes
from tidemark.operators import activity, dimensions, facts, graph, metrics, upkeep
from tidemark.operators.facts import equal_rows_together
from tidemark.plans import streams, web
from tidemark.sources.tables import SCHEMAS

D1 = dt.date(2023, 1, 1)


def d(n: int) -> dt.date:
    return D1 + dt.timedelta(days=n - 1)


def credits(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["actor_films"])


def test_cumulative_dimension_classes_and_idle_years(spark):
    df = credits(spark, [("A", "a1", "f1", 2000, 10, 9.0, "t1"), ("A", "a1", "f2", 2002, 10, 5.0, "t2")])
    out = dimensions.cumulative_dimension(df, "actorid", "actor", "year", ["film", "votes", "rating", "filmid"], "rating", 2000, 2003)
    rows = [(r.year, r.quality_class, r.is_active, len(r.films)) for r in out.orderBy("year").collect()]
    # A career mean of exactly 7 is not above 7, so 2002 is average, not good.
    assert rows == [(2000, "star", True, 1), (2001, "star", False, 1), (2002, "average", True, 2), (2003, "average", False, 2)]


def test_float_ratings_widen_before_the_mean(spark):
    df = credits(spark, [("A", "a1", "f1", 2000, 1, 8.1, "t1"), ("A", "a1", "f2", 2000, 1, 7.9, "t2")])
    out = dimensions.cumulative_dimension(df, "actorid", "actor", "year", ["film", "votes", "rating", "filmid"], "rating", 2000, 2000)
    assert out.first().quality_class == "star"
    exact = df.withColumn("rating", F.col("rating").cast("decimal(3,1)"))
    states = dimensions.period_states(exact, "actorid", "year", ["film"], "rating", 2000, 2000)
    decimal_class = states.select(dimensions.classify_mean(F.col("rating_sum"), F.col("rating_count"))).first()[0]
    assert decimal_class == "good"


def test_no_rating_is_bad_and_null_names_default(spark):
    df = credits(spark, [(None, "a1", "f1", 2000, None, None, "t1")])
    out = dimensions.cumulative_dimension(df, "actorid", "actor", "year", ["film", "votes", "rating", "filmid"], "rating", 2000, 2000)
    r = out.first()
    assert (r.actor, r.quality_class, r.is_active) == ("-", "bad", True)


def test_credits_before_start_count_but_do_not_make_a_year_active(spark):
    df = credits(spark, [("A", "a1", "old", 1965, 1, 9.0, "t0"), ("A", "a1", "new", 1972, 1, 5.0, "t1")])
    out = dimensions.cumulative_dimension(df, "actorid", "actor", "year", ["film", "votes", "rating", "filmid"], "rating", 1970, 1972)
    rows = [(r.year, r.is_active, [f.film for f in r.films]) for r in out.orderBy("year").collect()]
    assert rows == [(1970, False, ["old"]), (1971, False, ["old"]), (1972, True, ["old", "new"])]


def _snapshot(spark, classes):
    rows = [("a1", "A", y, c, True) for y, c in classes]
    return spark.createDataFrame(rows, "actorid string, actor string, year int, quality_class string, is_active boolean")


@pytest.mark.parametrize(
    "classes,expected",
    [
        ([(1, "good"), (2, "good"), (3, "bad"), (4, "good")], [(1, 2), (3, 3), (4, 4)]),
        ([(1, "good"), (2, None), (3, "good")], [(1, 1), (2, 2), (3, 3)]),
    ],
)
def test_scd2_backfill_streaks(spark, classes, expected):
    hist = dimensions.scd2_backfill(
        _snapshot(spark, classes), "actorid", "year", ["quality_class", "is_active"], {"actor_name": "actor"}, 4
    )
    assert sorted((r.start_date, r.end_date) for r in hist.collect()) == expected


def test_scd2_increment_extends_closes_keeps_and_opens(spark):
    history = spark.createDataFrame(
        [(k, k.upper(), "good", True, 1, 2, 2) for k in ("a", "b", "c")],
        "actorid string, actor_name string, quality_class string, is_active boolean, start_date int, end_date int, current_year int",
    )
    snapshot = spark.createDataFrame(
        [("a", "A2", 3, "good", True), ("b", "B", 3, "bad", True), ("d", "D", 3, "star", True)],
        "actorid string, actor string, year int, quality_class string, is_active boolean",
    )
    nxt = dimensions.scd2_increment(
        history, snapshot, "actorid", "year", ["quality_class", "is_active"], {"actor_name": "actor"}, 3
    )
    got = sorted((r.actorid, r.start_date, r.end_date, r.current_year, r.actor_name) for r in nxt.collect())
    assert got == [
        ("a", 1, 3, 3, "A2"),
        ("b", 1, 2, 3, "B"),
        ("b", 3, 3, 3, "B"),
        ("c", 1, 2, 3, "C"),
        ("d", 3, 3, 3, "D"),
    ]


def test_scd2_increment_shuffles_open_rows_only(spark):
    history = spark.createDataFrame(
        [("a", "A", "bad", True, 1, 1, 3), ("a", "A", "good", True, 2, 3, 3), ("b", "B", "bad", True, 1, 2, 3), ("b", "B", "good", False, 3, 3, 3)],
        "actorid string, actor_name string, quality_class string, is_active boolean, start_date int, end_date int, current_year int",
    )
    snapshot = spark.createDataFrame(
        [("a", "A", 4, "good", True), ("b", "B", 4, "good", True), ("c", "C", 4, "bad", True)],
        "actorid string, actor string, year int, quality_class string, is_active boolean",
    )
    advance = lambda dense: dimensions.scd2_increment(
        history, snapshot, "actorid", "year", ["quality_class", "is_active"], {"actor_name": "actor"}, 4, dense=dense
    )
    dense = advance(True)
    assert sorted(map(tuple, dense.collect())) == sorted(map(tuple, advance(False).collect()))
    plan = dense._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union") and plan.count("Window") == 1


def test_status_flags_are_case_sensitive(spark):
    df = spark.createDataFrame([("DNP - rest",), ("dnp",), (None,)], "comment string")
    flags = facts.status_flags("comment")
    assert [r[0] for r in df.select(flags["did_not_play"]).collect()] == [True, False, False]


def test_clock_minutes(spark):
    df = spark.createDataFrame([("34:30",), ("34",), ("x",), (None,), ("",), ("-",), ("12:",), ("1:2:3",)], "m string")
    assert [r[0] for r in df.select(clock_minutes("m")).collect()] == [34.5, 34.0, None, None, None, None, None, None]


def _events(spark, rows):
    full = [(None, None, u, None, h, t, t) for u, h, t in rows]
    return spark.createDataFrame(full, SCHEMAS["web_events"])


def test_datelist_backfill_dense_snapshots_and_wide_ids(spark):
    big = Decimal("13211327936935700000")
    ts = [dt.datetime(2023, 1, 1, 9), dt.datetime(2023, 1, 1, 18), dt.datetime(2023, 1, 3, 7)]
    ev = _events(spark, [(big, "h", t) for t in ts])
    daily = activity.daily_active(ev, "user_id", "event_time", d(1), d(4))
    snaps = activity.datelist_backfill(daily, "user_id", d(4))
    rows = [(r.user_id, r.date, r.dates_active) for r in snaps.orderBy("date").collect()]
    assert rows == [
        (big, d(1), [d(1)]),
        (big, d(2), [d(1)]),
        (big, d(3), [d(1), d(3)]),
        (big, d(4), [d(1), d(3)]),
    ]


def test_datelist_step_appends_prepends_and_carries(spark):
    prev = spark.createDataFrame([(1, [d(1)], d(1)), (2, [d(1)], d(1))], "k int, dates_active array<date>, date date")
    today = spark.createDataFrame([(1,), (3,)], "k int")
    out = {r.k: r.dates_active for r in activity.datelist_step(prev, today, "k", d(2)).collect()}
    assert out == {1: [d(1), d(2)], 2: [d(1)], 3: [d(2)]}
    newest = {r.k: r.dates_active for r in activity.datelist_step(prev, today, "k", d(2), newest_first=True).collect()}
    assert newest[1] == [d(2), d(1)]


def test_activity_map_step_merges(spark):
    schema = "k int, device_activity_datelist map<string,array<date>>"
    prev = spark.createDataFrame([(1, {"x": [d(1)]})], schema)
    today = spark.createDataFrame([(1, {"x": [d(2)], "y": [d(2)]})], schema)
    union = activity.activity_map_step(prev, today, "k", d(2)).first().device_activity_datelist
    first = activity.activity_map_step(prev, today, "k", d(2), merge="keep_first").first().device_activity_datelist
    assert union == {"x": [d(1), d(2)], "y": [d(2)]}
    assert first == {"x": [d(1)], "y": [d(2)]}
    swapped = activity.activity_map_step(today, prev, "k", d(2)).first().device_activity_datelist
    assert list(swapped) == ["x", "y"]


@pytest.mark.parametrize(
    "ages,aligned,aligned_bits,legacy,legacy_bits",
    [([0], 2147483648, 1, 0, 0), ([0, 1, 30], 3221225474, 3, 2147483652, 2)],
)
def test_bitmask_layouts(spark, ages, aligned, aligned_bits, legacy, legacy_bits):
    as_of = d(31)
    snap = spark.createDataFrame([(1, [as_of - dt.timedelta(days=a) for a in ages])], "k int, dates array<date>")
    a = activity.activity_bitmask(snap, "k", "dates", as_of).first()
    lg = activity.activity_bitmask(snap, "k", "dates", as_of, layout="legacy").first()
    assert (a.activity_mask, a.active_days, a.dim_is_active) == (aligned, aligned_bits, True)
    assert (lg.activity_mask, lg.active_days, lg.dim_is_active) == (legacy, legacy_bits, legacy_bits > 0)
    assert a.activity_bits == format(aligned, "032b")


def test_calendar_population_matches_mask(spark):
    as_of = d(31)
    snap = spark.createDataFrame([(1, [d(31), d(20), d(1), dt.date(2022, 12, 31)])], "k int, dates array<date>")
    cal = activity.activity_calendar(snap, "k", "dates", as_of)
    assert cal.count() == 31
    total = cal.agg(F.sum("bit_weight")).first()[0]
    assert total == activity.activity_bitmask(snap, "k", "dates", as_of).first().activity_mask


def test_daily_metrics_anonymous_hits_are_not_visitors(spark):
    t = dt.datetime(2023, 1, 1, 12)
    ev = _events(spark, [(Decimal(1), "h", t), (Decimal(1), "h", t), (None, "h", t)])
    m = metrics.daily_metrics(
        ev, "host", "event_time", {"hits": F.count(F.lit(1)), "visitors": F.count_distinct("user_id")}
    ).first()
    assert (m.hits, m.visitors) == (3, 1)


def test_month_arrays_padded_and_unpadded(spark):
    daily = spark.createDataFrame([(1, d(3), 2)], "k int, date date, hits long")
    padded = metrics.month_arrays(daily, "k", {"a": "hits"}, D1, d(4)).first().a
    unpadded = metrics.month_arrays(daily, "k", {"a": "hits"}, D1, d(4), pad=False).first().a
    assert padded == [0.0, 0.0, 2.0, 0.0]
    assert unpadded == [2.0, 0.0]


def test_metric_array_step_rerun_is_idempotent(spark):
    prev = spark.createDataFrame([(1, D1, "m", [1.0, 2.0])], "k int, month_start date, metric_name string, metric_array array<double>")
    today = spark.createDataFrame([(1, 5), (2, 7)], "k int, v long")
    once = metrics.metric_array_step(prev, today, "k", "m", "v", d(3))
    twice = metrics.metric_array_step(once, today, "k", "m", "v", d(3))
    got = {r.k: r.metric_array for r in twice.collect()}
    assert got == {1: [1.0, 2.0, 5.0], 2: [0.0, 0.0, 7.0]}


def test_sum_and_explode_slots(spark):
    df = spark.createDataFrame([("m", D1, [1.0, 2.0, 3.0]), ("m", D1, [10.0])], "metric_name string, month_start date, metric_array array<double>")
    summed = metrics.sum_metric_arrays(df, ["metric_name", "month_start"], slots=4)
    assert summed.first().summed_array == [11.0, 2.0, 3.0, None]
    days = metrics.metric_array_to_days(summed, ["metric_name"], col="summed_array").orderBy("date").collect()
    assert [(r.date, r.value) for r in days] == [(d(1), 11.0), (d(2), 2.0), (d(3), 3.0), (d(4), None)]
    trimmed = metrics.sum_metric_arrays(df, ["metric_name", "month_start"])
    assert trimmed.first().summed_array == [11.0, 2.0, 3.0]


def _lines(spark, rows):
    schema = SCHEMAS["game_details"]
    full = []
    for game, team, abbr, player, name, pts in rows:
        values = {f.name: None for f in schema.fields}
        values.update(game_id=game, team_id=team, team_abbreviation=abbr, team_city="c", player_id=player, player_name=name, pts=pts)
        full.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_player_vertex_counts_repeated_lines(spark):
    lines = _lines(spark, [(1, 5, "AAA", 7, "P", 10), (1, 5, "AAA", 7, "P", 10)])
    props = graph.player_vertices(lines).first().properties
    assert '"number_of_games":2' in props and '"total_points":20' in props


def test_pair_edges_both_directions_and_namesakes(spark):
    # p and q are teammates who share a name; r is on the other team.
    lines = _lines(spark, [(1, 5, "AAA", 1, "Same", 10), (1, 5, "AAA", 2, "Same", 20), (1, 6, "BBB", 3, "R", 5)])
    edges = graph.player_pair_edges(lines).collect()
    kinds = sorted(e.edge_type for e in edges)
    assert kinds == ["plays_against"] * 4 + ["shares_team"] * 2
    pq = {(e.subject_identifier, e.object_identifier): e.properties for e in edges if e.edge_type == "shares_team"}
    assert '"subject_points":10' in pq[("1", "2")] and '"object_points":20' in pq[("1", "2")]
    assert '"subject_points":20' in pq[("2", "1")]


def test_out_edges_match_on_type(spark):
    vertices = spark.createDataFrame([("1", "team", "{}"), ("1", "player", "{}")], "identifier string, type string, properties string")
    edges = spark.createDataFrame(
        [("1", "player", "2", "player", "shares_team", "{}")],
        "subject_identifier string, subject_type string, object_identifier string, object_type string, edge_type string, properties string",
    )
    out = graph.out_edges(vertices, edges, "player", "player").collect()
    assert len(out) == 1 and out[0].identifier == "1"


def test_upsert_replaces_listed_columns_even_with_null(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    got = {r.k: r.v for r in upkeep.upsert(target, updates, "k", ["v"]).collect()}
    assert got == {1: "a", 2: None, 3: "c"}
    with pytest.raises(upkeep.KeyViolation):
        upkeep.upsert(target, updates.unionByName(updates), "k", ["v"])


def test_dedup_by_key_with_order_is_total(spark):
    df = spark.createDataFrame([(1, 2, "late"), (1, 1, "early"), (2, 5, "only")], "k int, o int, v string")
    got = {r.k: r.v for r in facts.dedup_by_key(df, ["k"], ["o"]).collect()}
    assert got == {1: "early", 2: "only"}


def test_key_and_domain_checks(spark):
    df = spark.createDataFrame([(1, "star"), (1, "good"), (None, "weird"), (2, None)], "k int, c string")
    bad = {(r.k, r.n) for r in upkeep.key_violations(df, "k", "n").collect()}
    assert bad == {(1, 2), (None, 1)}
    dom = {(r.column, r.check): r.violations for r in upkeep.domain_violations(df, {"c": ["star", "good"]}, ["c"]).collect()}
    assert dom == {("c", "enum"): 1, ("c", "not_null"): 1}
    with pytest.raises(upkeep.DomainViolation):
        upkeep.assert_domains(df, {"c": ["star", "good"]})


def test_conform_casts_orders_and_defaults(spark):
    from pyspark.sql.types import BooleanType, LongType, StructField, StructType

    schema = StructType([StructField("b", BooleanType()), StructField("a", LongType())])
    out = upkeep.conform(spark.createDataFrame([(1, "x")], "a int, z string"), schema, {"b": False})
    assert out.columns == ["b", "a"] and out.first() == (False, 1)


def test_datelist_extend_equals_daily_steps(spark):
    prev = spark.createDataFrame([(1, [d(1)]), (2, [d(1)])], "k int, dates_active array<date>")
    daily = spark.createDataFrame([(1, d(3)), (3, d(3)), (3, d(4))], "k int, date date")
    out = {(r.k, r.date): r.dates_active for r in activity.datelist_extend(prev, daily, "k", d(2), d(4)).collect()}
    assert out == {
        (1, d(2)): [d(1)], (1, d(3)): [d(1), d(3)], (1, d(4)): [d(1), d(3)],
        (2, d(2)): [d(1)], (2, d(3)): [d(1)], (2, d(4)): [d(1)],
        (3, d(3)): [d(3)], (3, d(4)): [d(3), d(4)],
    }


def test_spine_items_and_active_agree_with_the_dimension(spark):
    rows = [("A", "a1", "f1", 1968, 1, 9.0, "t1"), ("A", "a1", "f2", 1971, None, None, "t2"), ("B", "b1", "f3", 2030, 1, 1.0, "t3")]
    df = credits(spark, rows)
    spine = {(r.actorid, r.year): r.first_period for r in dimensions.period_spine(df, "actorid", "year", 1970, 1972).collect()}
    assert spine == {("a1", 1970): 1968, ("a1", 1971): 1968, ("a1", 1972): 1968}
    films = dimensions.cumulative_items(df, "actorid", "year", ["film", "votes", "rating", "filmid"], 1970, 1972, "films")
    active = {r.year: r.is_active for r in dimensions.mark_active(df, "actorid", "year", 1970, 1972).collect()}
    assert active == {1970: False, 1971: True, 1972: False}
    classed = {r.year: r.quality_class for r in dimensions.classify_by_average(films, "films", "rating").collect()}
    dim = dimensions.cumulative_dimension(df, "actorid", "actor", "year", ["film", "votes", "rating", "filmid"], "rating", 1970, 1972)
    assert classed == {r.year: r.quality_class for r in dim.collect()} == {1970: "star", 1971: "star", 1972: "star"}


def test_more_rows_are_compared_by_more_tasks(spark):
    """Copies meet in one task, and a larger table gets more tasks."""
    rows = spark.range(4000).selectExpr("id % 2000 AS id", "IF(id % 2 = 0, NULL, 'x') AS text")
    for order in ([], ["id"]):
        dealt = equal_rows_together(rows, *order, rows_per_task=100)
        assert dealt.rdd.getNumPartitions() == 40
        assert dealt.distinct().count() == 2000
        assert dealt.distinct()._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


@pytest.fixture
def repeated_hits(spark, scratch, monkeypatch):
    """300 hits made up for the test, each delivered twice, compared by ten rows a task."""
    monkeypatch.setattr(facts.equal_rows_together, "__kwdefaults__", {"rows_per_task": 10})
    at = dt.datetime(2023, 1, 5, 12)
    hits = [(f"/{n % 300}", None, None, None, "made.up", at, at) for n in range(600)]
    spark.createDataFrame(hits, SCHEMAS["web_events"]).write.parquet(f"{scratch}/web_events.parquet")
    spark.createDataFrame([], SCHEMAS["devices"]).write.parquet(f"{scratch}/devices.parquet")
    return scratch


def test_repeated_rows_are_counted_by_many_tasks(spark, repeated_hits):
    rules = web.web_events_validation(spark, repeated_hits)
    assert {r["rule"]: r["violations"] for r in rules.collect()}["repeated_row"] == 300
    assert ", 60), REPARTITION_BY_NUM" in rules._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_are_removed_by_many_tasks(spark, repeated_hits):
    assert web.web_events_dedup(spark, repeated_hits, f"{repeated_hits}/clean").count() == 300
    assert len(glob.glob(f"{repeated_hits}/clean/event_date=2023-01-05/*.parquet")) > 8


def test_a_batch_is_compared_by_many_tasks(spark, repeated_hits):
    assert streams.web_events_stream_ingest(spark, repeated_hits, f"{repeated_hits}/stream").count() == 300
    assert len(glob.glob(f"{repeated_hits}/stream/ingested/batch=0/*.parquet")) > 8
