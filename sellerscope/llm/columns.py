"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once a row, even where ``use`` refers to it in a loop over an array."""
    return F.transform(F.array(value), use)[0]


def starts(n: Column, size: Column | int) -> Column:
    """Positions, from 0, at which a run of ``size`` elements can start among ``n``."""
    return F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(F.array().cast("array<int>"))
