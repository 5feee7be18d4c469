"""Pairings of catalogue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pairing of two catalogue tables (e.g. principals x datasets).

    Used only where the result itself is that product, such as a report
    with a row per principal and dataset, zero counts included.
    """
    return left.crossJoin(right)
