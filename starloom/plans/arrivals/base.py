"""Shared arrival rules: codebook lookups, cleaned air arrivals and their derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import NIL
from starloom.functions.time import date_key, day_offset_to_date
from starloom.operators.cleaning import keep_last_per_key
from starloom.sources.tables import read_table

NO_RECORD = "No record"
AIR_MODE = 1
# Codebooks whose codes are numbers written as text, compared as whole numbers.
NUMERIC_BOOKS = ("country", "mode", "visa")


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_records")


def read_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "code_labels")


def codebook_table(codes: DataFrame, book: str) -> DataFrame:
    """One (code, label) row per code of one codebook; a code listed twice takes the byte-smallest label.

    Numeric codebooks key on the code read as a number, so ``132.0`` finds
    ``'132'``.
    """
    rows = codes.where(F.col("codebook") == book)
    key = F.col("code").try_cast("double") if book in NUMERIC_BOOKS else F.col("code")
    return rows.groupBy(key.alias("code")).agg(F.min("label").alias("label")).where(F.col("code").isNotNull())


class Codebooks:
    """The lookups of one code_labels table, by codebook. Spark broadcasts them while they are small in bytes."""

    def __init__(self, codes: DataFrame):
        self.codes = codes

    def __getitem__(self, book: str) -> DataFrame:
        return codebook_table(self.codes, book)


def decode(df: DataFrame, col: str, table: DataFrame, out: str, default: str | None = NO_RECORD) -> DataFrame:
    """Add ``out``: the label of ``col`` in ``table``; an unlisted or NULL code gives ``default``."""
    lk = table.select(F.col("code").alias(f"_code_{out}"), F.col("label").alias(f"_label_{out}"))
    joined = df.join(lk, df[col] == lk[f"_code_{out}"], "left")
    label = F.col(f"_label_{out}")
    if default is not None:
        label = F.coalesce(label, F.lit(default))
    return joined.withColumn(out, label).drop(f"_code_{out}", f"_label_{out}")


def air_arrivals(raw: DataFrame) -> DataFrame:
    """Cleaned air arrivals: mode 1, age (NULL read as 0) at least 0, and per cicid the record with the largest _c0.

    The later record of a corrected cicid wins; identical repeats collapse.
    """
    kept = raw.where((F.col("i94mode") == AIR_MODE) & (F.coalesce(F.col("i94bir"), F.lit(0.0)) >= 0))
    return keep_last_per_key(kept, ["cicid"], ["_c0"])


def arrival_date(c: str = "arrdate") -> Column:
    """Arrival day number → date (day 0 is a real date here)."""
    return day_offset_to_date(c, zero_as_null=False)


def departure_date(c: str = "depdate") -> Column:
    """Departure day number → date; NULL or 0 give NULL."""
    return day_offset_to_date(c, zero_as_null=True)


def address_to(c: str = "i94addr") -> Column:
    """Destination state code: the text up to the first space, trimmed; 'Nil' when NULL."""
    return F.coalesce(F.trim(F.get(F.split(F.col(c), " "), 0)), F.lit(NIL))


def port_city(label: Column | str) -> Column:
    """City of a port label: text before its first comma, trimmed, lower-cased."""
    lab = F.col(label) if isinstance(label, str) else label
    return F.lower(F.trim(F.get(F.split(lab, ","), 0)))


def nil(c: str) -> Column:
    """Text column with NULL shown as 'Nil'."""
    return F.coalesce(F.col(c), F.lit(NIL))


def whole(c: str, kind: str = "int", null_as_zero: bool = False) -> Column:
    """A double column as a whole number (toward zero)."""
    v = F.col(c)
    if null_as_zero:
        v = F.coalesce(v, F.lit(0.0))
    return v.try_cast(kind)


def with_port_city(df: DataFrame, books: Codebooks, out: str = "portOfEntryCity") -> DataFrame:
    """Add the port-of-entry city decoded from i94port (unknown ports give 'no record')."""
    return decode(df, "i94port", books["port"], "_port_label").withColumn(
        out, port_city("_port_label")).drop("_port_label")


def arrival_flags() -> list[Column]:
    return [nil("entdepa").alias("arrivalFlag"), nil("entdepd").alias("departureFlag"),
            nil("entdepu").alias("updateFlag"), nil("matflag").alias("matchFlag")]


def stay_columns() -> list[Column]:
    return [F.col("cicid").try_cast("long").alias("Tourist_id"), date_key(arrival_date()).alias("arrivedate_id"),
            departure_date().alias("departdate")]


# SQL pieces stating the same rules for an independent engine.
AIR_ARRIVALS_CTE = """
air AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY _c0 DESC) AS rn
    FROM arrival_records WHERE i94mode = 1 AND coalesce(i94bir, 0) >= 0)
  WHERE rn = 1)"""

PORT_LABELS_CTE = """
ports AS (SELECT code, min(label) AS label FROM code_labels WHERE codebook = 'port' GROUP BY code)"""


def numeric_book_cte(book: str) -> str:
    return f"""
{book}_book AS (
  SELECT TRY_CAST(code AS DOUBLE) AS code, min(label) AS label FROM code_labels
  WHERE codebook = '{book}' AND TRY_CAST(code AS DOUBLE) IS NOT NULL GROUP BY 1)"""


SQL_ARRIVAL_DATE = "(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER))"
SQL_DEPARTURE_DATE = "(CASE WHEN depdate <> 0 THEN DATE '1960-01-01' + CAST(floor(depdate) AS INTEGER) END)"
SQL_PORT_CITY = "lower(trim(split_part(coalesce(p.label, 'No record'), ',', 1)))"
SQL_ADDRESS_TO = "coalesce(trim(split_part(i94addr, ' ', 1)), 'Nil')"
