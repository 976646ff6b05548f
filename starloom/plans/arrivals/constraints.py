"""The rules that the arrivals star declares for its columns, and how many rows break each."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.arrivals.cleaning import write_clean_tables
from starloom.plans.arrivals.star import build_star
from starloom.session import run_dir, use_utc

PRIMARY_KEYS = {"fact": "arrive_id", "state": "AddressTo", "tourist": "Tourist_id", "airport": "airport_id",
                "arrival_date": "arrivedate_id"}
NOT_NULL = {"airport": ["portOfEntryCity"]}
UNIQUE = {"airport": ["portOfEntryCity"]}

# Most UTF-8 bytes of a text column, in every table that has it.
WIDTHS = {
    "AddressTo": 5, "StateCode": 5, "arrivalFlag": 5, "departureFlag": 5, "updateFlag": 5, "matchFlag": 5, "gender": 5,
    "gps_code": 5, "iata_code": 5, "local_code": 5, "iso_country": 5, "municipality": 5, "statecode": 5,
    "admittedDate": 10, "visatype": 10, "visapost": 10, "airline": 10, "issuanceNum": 10, "airport_code": 10,
    "State": 20, "Visa": 20, "flight_no": 20, "arrivedate_id": 20, "portOfEntryCity": 30,
}


def constraint_violations(df: DataFrame, table: str, primary_key: str, not_null: list[str] = (), unique: list[str] = (),
                          widths: dict[str, int] | None = None) -> DataFrame:
    """(table_name, column_name, rule, violations, passed) of every declared rule.

    The table is grouped by its primary key, and all other counts ride along, so
    one scan is enough; each further unique column costs one more. All rows that
    share a repeated value break a key, NULL breaks only ``primary_key`` and ``not_null``.
    """
    rules = {(c, "not_null"): F.col(c).isNull() for c in not_null}
    rules |= {(c, "width"): F.octet_length(c) > n for c, n in (widths or {}).items() if c in df.columns}
    sums = [F.count_if(broken).alias(f"_{i}") for i, broken in enumerate(rules.values())]
    keys = df.groupBy(primary_key).agg(F.count("*").alias("_n"), *sums)
    broken_key = F.sum(F.when((F.col("_n") > 1) | F.col(primary_key).isNull(), F.col("_n")))
    one = keys.agg(broken_key.alias("_key"), *(F.sum(f"_{i}").alias(f"_{i}") for i in range(len(rules))))
    rows = [((primary_key, "primary_key"), "_key"), *((rule, f"_{i}") for i, rule in enumerate(rules))]
    found = [one.select(F.explode(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(n).alias("violations")) for (c, rule), n in rows))).alias("r")).select("r.*")]
    for c in unique:
        repeated = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("n")).where("n > 1")
        found.append(repeated.agg(F.sum("n").alias("violations")).select(F.lit(c).alias("column_name"), F.lit("unique").alias("rule"), "violations"))
    violations = F.coalesce("violations", F.lit(0))
    return reduce(DataFrame.unionByName, found).select(
        F.lit(table).alias("table_name"), "column_name", "rule", violations.alias("violations"), (violations == 0).alias("passed"))


def arrivals_constraint_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the arrivals star, then write and return how many rows break each rule that its tables declare."""
    use_utc(spark)
    folder = run_dir(spark, "arrivals_constraints")
    write_clean_tables(spark, data_dir, f"{folder}/clean")
    star = build_star(spark, f"{folder}/clean", f"{folder}/star", check_keys=False)
    parts = [constraint_violations(star[t], t, key, NOT_NULL.get(t, []), UNIQUE.get(t, []), WIDTHS) for t, key in PRIMARY_KEYS.items()]
    path = path or f"{folder}/report"
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
