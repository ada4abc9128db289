"""Groups of linked users and player ratings, against plain versions over the same feeds."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from conftest import duck, tables
from tidemark.plans.devices import user_device_groups
from tidemark.plans.graph import player_head_to_head_scores


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_users_are_grouped_through_shared_devices(spark, scale):
    hits = duck(scale).execute("SELECT DISTINCT user_id::VARCHAR, device_id::VARCHAR FROM web_events WHERE user_id IS NOT NULL").fetchall()
    users, owners = defaultdict(set), defaultdict(set)
    for user, device in hits:
        users[int(user)].update([device] if device else [])
        owners[device].add(int(user))
    expected, seen = set(), set()
    for start in users:
        if start in seen:
            continue
        group, open_users = {start}, [start]
        while open_users:
            linked = {u for d in users[open_users.pop()] for u in owners[d]} - group
            group |= linked
            open_users += linked
        seen |= group
        devices = {d for u in group for d in users[u]}
        expected |= {(u, min(group), len(group), len(devices)) for u in group}
    got = [(int(r[0]), int(r[1]), r[2], r[3]) for r in user_device_groups(spark, tables(scale)).collect()]
    assert len(got) == len(expected) and set(got) == expected
