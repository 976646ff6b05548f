"""Joins that keep the rows of one frequent key apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_classes(rows: DataFrame, classes: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined with ``classes`` on ``key``; ``classes`` has one row a key and its number of rows in ``size``.

    At most ``SHARE`` classes can each hold one in ``SHARE`` of all rows or
    more. These are broadcast, so their rows stay where they are. All other
    keys are too small to slow a task down.
    """
    total = classes.agg(F.sum(size)).first()[0] or 0
    frequent, others = classes.where(F.col(size) * SHARE >= total).drop(size), classes.where(F.col(size) * SHARE < total).drop(size)
    return rows.join(F.broadcast(frequent), key).unionByName(
        rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(others, key, "left"))
