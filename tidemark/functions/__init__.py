"""Column-level building blocks shared by the operators.

Each helper returns a Spark ``Column`` made of built-in expressions, so it
stays inside whole-stage code generation and never calls into Python.
"""

from tidemark.functions.arrays import dense_slots, put_slot, slot_sum
from tidemark.functions.bits import bit_pattern, day_mask, day_weight, mask_bits
from tidemark.functions.clock import clock_minutes
from tidemark.functions.dates import as_date, day_of, in_days, next_midnight
from tidemark.functions.json import json_object

__all__ = [
    "as_date",
    "bit_pattern",
    "clock_minutes",
    "day_mask",
    "day_of",
    "day_weight",
    "dense_slots",
    "in_days",
    "json_object",
    "mask_bits",
    "next_midnight",
    "put_slot",
    "slot_sum",
]
