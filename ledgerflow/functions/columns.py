"""Helpers for building Column expressions from Python values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of the given type from nested lists and dicts, which `lit` does not support."""
    return from_json(lit(json.dumps(value)), data_type)
