"""Data-quality checks. Each returns a small DataFrame; only ``enforce`` raises.

Checks over one table run as a single aggregation, so a table is scanned once
however many rules it has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = "table_name string, check_name string, failures long, passed boolean"


def check_not_empty(df: DataFrame, table: str) -> DataFrame:
    """One row: the table's row count and whether it has any rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))


def check_duplicates(df: DataFrame, col: str, count_name: str = "duplicates") -> DataFrame:
    """Key values that occur more than once, with their counts; NULL keys are never reported."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name)) \
        .where(F.col(count_name) > 1)


def check_nulls(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_rule(df: DataFrame, rule: str, violation: Column, expected: int) -> DataFrame:
    """Count rows breaking a rule and compare the count with the expected number."""
    return df.agg(F.count_if(violation).alias("violations")).select(
        F.lit(rule).alias("rule"), F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
        F.lit(expected).cast("long").alias("expected"),
        (F.coalesce("violations", F.lit(0)) == F.lit(expected)).alias("passed"))


def check_row_count(df: DataFrame, table: str, expected: int) -> DataFrame:
    """Compare a table's row count with the expected number."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count", F.lit(expected).cast("long").alias("expected"),
        (F.col("row_count") == F.lit(expected)).alias("passed"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Missing values per column in one pass: NULL, or NaN in float and double columns."""
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f.name))
    one = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                           F.col(f"`{f.name}`").cast("long").alias("missing"))
                                  for f in df.schema.fields]))
    return one.select(stacked.alias("r")).select("r.*")


def check_foreign_keys(fact: DataFrame, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose non-NULL key has no dimension row."""
    keys = dim.select(F.col(dim_key).alias("_dk")).distinct()
    return fact.where(F.col(key).isNotNull()).join(keys, fact[key] == keys["_dk"], "left_anti")


def check_contract(df: DataFrame, table: str, not_null: list[str] | None = None,
                   unique: list[list[str]] | None = None, max_bytes: dict[str, int] | None = None) -> DataFrame:
    """Declared constraints as counted violations: NOT NULL columns, UNIQUE (or primary) keys, text widths.

    NULL and width rules share one aggregation; each unique key adds one
    grouped count of repeated non-NULL key values.
    """
    counts: dict[str, Column] = {}
    for c in not_null or []:
        counts[f"not_null:{c}"] = F.col(c).isNull()
    for c, w in (max_bytes or {}).items():
        counts[f"max_bytes:{c}"] = F.octet_length(F.col(c)) > w
    checks = TableChecks(table, df, counts=counts, not_empty=False)
    parts = [checks.report()] if counts else []
    for key in unique or []:
        present = F.lit(True)
        for k in key:
            present = present & F.col(k).isNotNull()
        dup = (df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .agg(F.count(F.lit(1)).cast("long").alias("failures"))
               .select(F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(key)).alias("check_name"),
                       "failures", (F.col("failures") == 0).alias("passed")))
        parts.append(dup)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class TableChecks:
    """Rules for one table, evaluated in one pass over it.

    ``counts`` maps a check name to a condition counted over rows;
    ``duplicate_keys`` names key columns whose repeated (non-NULL) values are
    counted; ``not_empty`` adds a check that fails on an empty table. With a
    key, the table is grouped once by it and every other rule is summed from
    the per-key counts; a second key costs one more grouped pass.
    """

    name: str
    df: DataFrame
    counts: dict[str, Column] | None = None
    duplicate_keys: list[str] | None = None
    not_empty: bool = True

    def report(self) -> DataFrame:
        counts = self.counts or {}
        keys = list(self.duplicate_keys or [])
        if keys:
            key = keys.pop(0)
            grouped = self.df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                               *[F.count_if(cond).alias(check) for check, cond in counts.items()])
            base = grouped.agg(F.sum("_n").alias("_rows"),
                               F.count_if((F.col("_n") > 1) & F.col(key).isNotNull()).alias("_dup"),
                               *[F.sum(check).alias(check) for check in counts])
        else:
            base = self.df.agg(F.count(F.lit(1)).alias("_rows"),
                               *[F.count_if(cond).alias(check) for check, cond in counts.items()])
        rows = []
        if self.not_empty:
            rows.append(F.struct(F.lit("not_empty").alias("check_name"),
                                 F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, 1).otherwise(0).cast("long")
                                 .alias("failures")))
        for check in counts:
            rows.append(F.struct(F.lit(check).alias("check_name"),
                                 F.coalesce(F.col(check), F.lit(0)).cast("long").alias("failures")))
        if self.duplicate_keys:
            rows.append(F.struct(F.lit("unique_key").alias("check_name"), F.col("_dup").cast("long").alias("failures")))
        out = base.select(F.explode(F.array(*rows)).alias("r")).select(
            F.lit(self.name).alias("table_name"), "r.check_name", "r.failures")
        for key in keys:
            dup = check_duplicates(self.df, key, "_n").agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                F.lit(self.name).alias("table_name"), F.lit(f"unique_key:{key}").alias("check_name"), "failures")
            out = out.unionByName(dup)
        return out.withColumn("passed", F.col("failures") == 0)


def quality_report(checks: list[TableChecks], extra: list[DataFrame] | None = None) -> DataFrame:
    """All checks of all tables as one report DataFrame."""
    parts = [c.report() for c in checks] + list(extra or [])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report: DataFrame) -> None:
    """Raise naming every failed check of a (small, already written) report."""
    failed = report.where(~F.col("passed")).select("table_name", "check_name", "failures").collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.check_name} ({r.failures})" for r in failed)
        raise RuntimeError(f"data quality checks failed: {names}")
