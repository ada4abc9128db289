"""Reusable DataFrame operators, grouped by the table family they build."""

from tidemark.operators import activity, engagement, upkeep

__all__ = ["activity", "engagement", "upkeep"]
