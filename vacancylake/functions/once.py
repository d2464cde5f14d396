"""Helpers that avoid repeated evaluation of expensive expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal that Spark constant-folds during planning instead of rebuilding per row."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]


def select_non_null(expr: Column) -> Column:
    """Select ``expr`` and drop the rows where it is null.

    A filter gives the same result, but predicate pushdown would duplicate the expression at the scan.
    """
    return F.explode(F.array_compact(F.array(expr)))
