"""Ordering helpers: global top-k with deterministic ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int | None) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``keys`` ascending, NULL last.

    With a limit Spark plans ``TakeOrderedAndProject``: each partition keeps
    its own k best rows and only those reach the final merge, so no global
    sort or shuffle of the input happens.  ``k=None`` returns every row,
    fully ordered.
    """
    ordering = [F.col(measure).desc_nulls_last()] + [F.col(key).asc_nulls_last() for key in keys]
    ordered = df.orderBy(*ordering)
    return ordered if k is None else ordered.limit(k)
