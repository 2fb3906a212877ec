"""Helpers that evaluate an expensive expression only once per row.

Catalyst inlines an expression into every filter and lambda that references it. This is cheap for
arithmetic but very expensive for JSON parsing or sorting.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, transform


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters do not recompute it. Use as a top-level column."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def array_literal(value: list, data_type: str) -> Column:
    """Build a large array literal, sent to the JVM as one JSON string and constant-folded during planning."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
