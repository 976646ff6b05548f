"""Projection, filtering, sentinel filling and imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_rename(df: DataFrame, mapping: dict[str, str] | list[tuple[str, str]]) -> DataFrame:
    """Select, reorder and rename in one projection; names may hold spaces or hyphens."""
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in pairs])


def filter_non_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text column is neither NULL nor the empty string."""
    return df.where(F.col(col) != "")


def fill_sentinels(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULL with a per-column sentinel such as 0 or 'Nil'."""
    return df.na.fill(values)


def drop_nulls(df: DataFrame, how: str = "any", subset: list[str] | None = None) -> DataFrame:
    """Drop rows with any, or all, of the (named) columns missing."""
    return df.na.drop(how=how, subset=subset)


def label_case(pred: Column, yes: str, no: str) -> Column:
    """``yes`` where ``pred`` holds; ``no`` otherwise, NULL included."""
    return F.when(pred, F.lit(yes)).otherwise(F.lit(no))


def impute_mean(df: DataFrame, cols: list[str], complete_over: list[str] | None = None) -> DataFrame:
    """Fill NULLs in ``cols`` with their means over fully complete rows.

    A row is complete when none of ``complete_over`` (default: every column)
    is NULL. Integer columns take the mean cut toward zero (2.9 gives 2). The
    means come from one distributed aggregation whose single row (one number
    per column) becomes literals of the fill expression.
    """
    complete_over = complete_over or df.columns
    complete = F.lit(True)
    for c in complete_over:
        complete = complete & F.col(c).isNotNull()
    means = df.agg(*[F.avg(F.when(complete, F.col(c))).alias(c) for c in cols]).first()
    kinds = dict(df.dtypes)
    filled = []
    for c in df.columns:
        if c in cols and means[c] is not None:
            mean = means[c]
            if kinds[c] in ("int", "bigint", "smallint", "tinyint"):
                mean = int(mean)
            filled.append(F.coalesce(F.col(c), F.lit(mean).cast(df.schema[c].dataType)).alias(c))
        else:
            filled.append(F.col(c))
    return df.select(*filled)


def _one_per_key(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(name) == 1).drop(name)


def keep_first_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the first in ``order`` (ascending, NULLs first).

    Planned as a group limit: each task keeps its first row per key before
    the shuffle, and the final pick runs after it, so a hot key ships one
    row per task rather than its whole group. ``order`` must break ties, or
    tied rows must be copies.
    """
    cols = [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]
    return _one_per_key(df, keys, cols, "_first_rn")


def keep_last_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the last in ``order`` (NULLs count as smallest), with the same group-limit plan."""
    cols = [F.col(o).desc_nulls_last() if isinstance(o, str) else o.desc_nulls_last() for o in order]
    return _one_per_key(df, keys, cols, "_last_rn")


def nan_to_null(df: DataFrame) -> DataFrame:
    """NaN in float and double columns becomes NULL."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def regrain(df: DataFrame, keys: list[str], sums: list[str] | None = None, means: list[str] | None = None,
            rename: dict[str, str] | None = None) -> DataFrame:
    """Aggregate to a coarser key: sums and unweighted means of measures, keeping (or renaming) their names.

    NULLs are ignored by both; sums of integer columns come out as whole numbers.
    """
    rename = rename or {}
    aggs = [F.sum(c).alias(rename.get(c, c)) for c in sums or []] + \
           [F.avg(c).alias(rename.get(c, c)) for c in means or []]
    return df.groupBy(*[F.col(k).alias(rename.get(k, k)) for k in keys]).agg(*aggs)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns; a value that does not convert becomes NULL instead of failing the job.

    Text to a whole-number type goes through double, so '11.0' reads as 11.
    """
    whole = ("int", "integer", "bigint", "long", "smallint", "tinyint")
    cols = []
    for c in df.columns:
        if c not in types:
            cols.append(F.col(c))
            continue
        kind = types[c]
        value = F.col(c)
        if kind in whole and dict(df.dtypes)[c] == "string":
            value = value.try_cast("double")
            value = F.when(~F.isnan(value), value)
        cols.append(value.try_cast(kind).alias(c))
    return df.select(*cols)
