"""Keyed merges of a batch into a target table, with the upsert rules of row stores.

Each merge returns the merged table as a DataFrame; the caller writes it to a
new location (never over a path the plan is still reading). ``order`` lists
the columns that put rows in load order; it must break every tie. Target rows
always come before batch rows. Every merge is one keyed aggregation whose
partial (map-side) step runs before the shuffle, so a hot key costs one row
per task, not its whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SRC = "_merge_src"


def _load_order(order: list[str | Column]) -> Column:
    parts = [F.col(_SRC)] + [F.col(o) if isinstance(o, str) else o for o in order]
    return F.struct(*parts)


def _stack(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    batch = batch.withColumn(_SRC, F.lit(1))
    if target is None:
        return batch
    return target.withColumn(_SRC, F.lit(0)).unionByName(batch, allowMissingColumns=True)


def _unpack(merged: DataFrame, keys: list[str], packed: list[tuple[str, list[str]]]) -> DataFrame:
    cols = [F.col(k) for k in keys]
    for name, members in packed:
        cols += [F.col(f"{name}.{m}").alias(m) for m in members]
    return merged.select(*cols)


def merge_insert_ignore(target: DataFrame | None, batch: DataFrame, keys: list[str],
                        order: list[str | Column], columns: list[str] | None = None) -> DataFrame:
    """Insert-or-ignore: the first row per key wins; keys already in the target keep their row.

    With ``columns``, the result has only the keys and these; columns that serve the order alone aren't moved twice.
    """
    stacked = _stack(target, batch)
    values = [c for c in columns or stacked.columns if c not in keys and c != _SRC]
    merged = stacked.groupBy(*keys).agg(F.min_by(F.struct(*values), _load_order(order)).alias("_first"))
    return _unpack(merged, keys, [("_first", values)])


def merge_update_columns(target: DataFrame | None, batch: DataFrame, keys: list[str], update: list[str],
                         order: list[str | Column]) -> DataFrame:
    """Insert-or-update: ``update`` columns come from the last row per key (even if NULL), the rest from the first."""
    stacked = _stack(target, batch)
    keep = [c for c in stacked.columns if c not in keys and c not in update and c != _SRC]
    ordering = _load_order(order)
    aggs = [F.max_by(F.struct(*update), ordering).alias("_last")]
    if keep:
        aggs.append(F.min_by(F.struct(*keep), ordering).alias("_first"))
    merged = stacked.groupBy(*keys).agg(*aggs)
    packed = ([("_first", keep)] if keep else []) + [("_last", update)]
    out = _unpack(merged, keys, packed)
    return out.select(*[c for c in stacked.columns if c != _SRC])


def merge_last_write_wins(target: DataFrame | None, batch: DataFrame, keys: list[str],
                          order: list[str | Column]) -> DataFrame:
    """Plain insert into a key-value store: the last row per key replaces earlier ones."""
    stacked = _stack(target, batch)
    values = [c for c in stacked.columns if c not in keys and c != _SRC]
    merged = stacked.groupBy(*keys).agg(F.max_by(F.struct(*values), _load_order(order)).alias("_last"))
    return _unpack(merged, keys, [("_last", values)])
