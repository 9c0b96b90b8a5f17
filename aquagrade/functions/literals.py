"""Helpers for SQL identifiers and literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a SQL double with exactly this value; a bare `0.15` would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def with_optimizer_barrier(expression: str) -> str:
    """Wrap an expensive expression in a one-row generator so downstream filters do not recompute it.

    The optimizer would inline a plain column's expression into every filter that references it.
    """
    return f"explode(array({expression}))"


def array_literal(value: list | tuple, data_type: str) -> Column:
    """Build a model-sized lookup array, optionally nested, that is constant-folded into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
