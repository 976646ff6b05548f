"""Joins, aggregations and orderings shared by the pipelines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_first_match(df: DataFrame, lookup: DataFrame, on: list[tuple[str, str]], take: list[str],
                     order: list[str]) -> DataFrame:
    """Left join keeping, per row, only the first lookup match in ``order`` (NULLs when none).

    The lookup is reduced to one row per key before the join, so the join
    never fans out.
    """
    lk = [b for _, b in on]
    ordering = F.struct(*[F.col(o) for o in order])
    one = lookup.groupBy(*lk).agg(F.min_by(F.struct(*take), ordering).alias("_m"))
    one = one.select(*[F.col(b).alias(f"_lk_{b}") for b in lk], *[F.col(f"_m.{t}").alias(t) for t in take])
    cond = None
    for a, b in on:
        c = df[a] == one[f"_lk_{b}"]
        cond = c if cond is None else cond & c
    out = df.join(one, cond, "left")
    return out.drop(*[f"_lk_{b}" for b in lk])


def join_enrich_keys(fact: DataFrame, key: Column | str, key_name: str, attrs: DataFrame,
                     attr_key: str) -> DataFrame:
    """Distinct observed keys of ``fact``, each with its attributes where known (NULLs otherwise).

    Keys are made distinct before the join, so the join reads one row per key.
    """
    k = F.col(key) if isinstance(key, str) else key
    keys = fact.select(k.alias(key_name)).distinct()
    return keys.join(attrs, keys[key_name] == attrs[attr_key], "left").drop(attrs[attr_key]) \
        if attr_key != key_name else keys.join(attrs, key_name, "left")


def join_tuple_in(df: DataFrame, tuples: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``cols`` equal one of the rows of ``tuples`` (a row-valued IN)."""
    return df.join(tuples.select(*cols).distinct(), cols, "left_semi")


def join_star(fact: DataFrame, dims: list[tuple[DataFrame, str]], how: str = "inner") -> DataFrame:
    """Join a fact to its dimensions, each given as (dimension, key column); Spark broadcasts those small in bytes."""
    for dim, key in dims:
        fact = fact.join(dim, key, how)
    return fact


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-task top-k followed by a final merge."""
    return df.orderBy(*order).limit(k)


def union_batches(dfs: list[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def conditional_count(pred: Column) -> Column:
    """Rows where ``pred`` holds; NULL on empty input, like ``SUM(CASE ...)``."""
    return F.sum(F.when(pred, 1).otherwise(0))
