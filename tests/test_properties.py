"""Properties that hold for any input, checked on generated rows."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import activity, dimensions, graph
from tidemark.sources.tables import SCHEMAS

D0 = dt.date(2023, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

activity_rows = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 6)), min_size=1, max_size=25)


@SETTINGS
@given(rows=activity_rows)
def test_folding_daily_steps_equals_the_backfill(spark, rows):
    daily = spark.createDataFrame([(k, D0 + dt.timedelta(days=o)) for k, o in rows], "k int, date date")
    end = D0 + dt.timedelta(days=6)
    backfill = {(r.k, r.date): r.dates_active for r in activity.datelist_backfill(daily, "k", end).collect()}
    state = spark.createDataFrame([], "k int, dates_active array<date>, date date")
    folded = {}
    for o in range(7):
        day = D0 + dt.timedelta(days=o)
        state = activity.datelist_step(state, daily.where(daily.date == day).select("k"), "k", day)
        rows_today = state.collect()
        folded.update({(r.k, r.date): r.dates_active for r in rows_today})
        state = spark.createDataFrame(rows_today, "k int, dates_active array<date>, date date")
    assert folded == backfill


@SETTINGS
@given(days=st.sets(st.integers(-5, 40), max_size=20))
def test_mask_bits_count_the_active_days_in_the_window(spark, days):
    as_of = D0 + dt.timedelta(days=30)
    dates = sorted(D0 + dt.timedelta(days=o) for o in days)
    snap = spark.createDataFrame([(1, dates)], "k int, dates array<date>")
    mask = activity.activity_bitmask(snap, "k", "dates", as_of).first()
    inside = [d for d in dates if 0 <= (as_of - d).days < 31]
    assert mask.active_days == len(inside)
    assert mask.activity_mask == sum(1 << (31 - (as_of - d).days) for d in inside)


line_rows = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 6), st.sampled_from(["AAA", "BBB", None]), st.one_of(st.none(), st.integers(0, 40))),
    min_size=2,
    max_size=20,
    unique_by=lambda t: (t[0], t[1]),
)


@SETTINGS
@given(rows=line_rows)
def test_pair_edges_are_symmetric_with_points_swapped(spark, rows):
    schema = SCHEMAS["game_details"]
    full = []
    for game, player, abbr, pts in rows:
        values = {f.name: None for f in schema.fields}
        values.update(game_id=game, team_id=1, team_abbreviation=abbr, team_city="c", player_id=player, player_name="x", pts=pts)
        full.append(tuple(values[f.name] for f in schema.fields))
    edges = graph.player_pair_edges(spark.createDataFrame(full, schema)).collect()
    props = {(e.subject_identifier, e.object_identifier, e.edge_type): json.loads(e.properties) for e in edges}
    for (s, o, t), p in props.items():
        mirror = props[(o, s, t)]
        assert (mirror["num_games"], mirror["subject_points"], mirror["object_points"]) == (
            p["num_games"], p["object_points"], p["subject_points"]
        )
    pairs = sum(1 for a in rows for b in rows if a[0] == b[0] and a[1] != b[1])
    assert sum(p["num_games"] for p in props.values()) == pairs


@SETTINGS
@given(classes=st.lists(st.sampled_from(["star", "good", "bad", None]), min_size=1, max_size=12))
def test_scd2_streaks_cover_the_years_without_overlap(spark, classes):
    rows = [("a1", "A", 2000 + i, c, i % 3 == 0) for i, c in enumerate(classes)]
    snap = spark.createDataFrame(rows, "actorid string, actor string, year int, quality_class string, is_active boolean")
    as_of = 2000 + len(classes) - 1
    hist = dimensions.scd2_backfill(snap, "actorid", "year", ["quality_class", "is_active"], {"actor_name": "actor"}, as_of)
    spans = sorted((r.start_date, r.end_date, r.quality_class, r.is_active) for r in hist.collect())
    covered = []
    for start, end, cls, active in spans:
        covered += [(y, cls, active) for y in range(start, end + 1)]
    assert covered == [(y, c, a) for _, _, y, c, a in rows]
