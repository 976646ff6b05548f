"""Erasing listeners from stored tables when they ask for it.

Only partitions that hold rows of these listeners are rewritten. The rows to
keep are written aside first, because a table cannot be read and replaced at
once; rows to erase are never copied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.music.loads import music_lake_load
from starloom.plans.music.logs import log_dedup_by_day
from starloom.session import cut_lineage, run_dir, use_utc
from starloom.sources.sinks import sink_parquet, sink_partitioned

ERASED_USERS = ("1000", "1003")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a partition column that is null


class ErasureIncomplete(RuntimeError):
    """Rows of erased listeners are still stored."""


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with listeners' rows.

    ``part`` names a row's partition in the report and may use only the
    columns in ``partition_by`` (numbers or dates), so that Spark can leave
    out the files of other partitions.
    """

    name: str
    path: str
    user_column: str
    part: Column
    partition_by: tuple[str, ...] = ()


def _rows_by_part(spark: SparkSession, table: StoredTable, users: Column) -> DataFrame:
    return cut_lineage(spark.read.parquet(table.path).groupBy(table.part.alias("part"), *table.partition_by).agg(
        F.count("*").alias("rows"), F.count_if(users).alias("hits")))


def erase_users(spark: SparkSession, table: StoredTable, user_ids: list[str]) -> DataFrame:
    """Delete these users' rows and report, for each partition with rows, how many it held, lost and holds now.

    Ids are compared exactly; rows without a user stay. A partition that loses
    all its rows keeps an empty file. Raises ``ErasureIncomplete`` if the stored
    table still has a row of these users. Running it again erases nothing.
    """
    users = F.coalesce(F.col(table.user_column).isin(list(user_ids)), F.lit(False))
    before = _rows_by_part(spark, table, users)
    touched = before.where("hits > 0").collect()  # one row a partition
    if touched:
        stored = spark.read.parquet(table.path)
        kept = stored.where(table.part.isin([t["part"] for t in touched]) & ~users)
        if table.partition_by:
            # Files are read and written partition by partition, so no row has to change its task.
            aside = run_dir(spark, "kept")
            sink_partitioned(kept, aside, list(table.partition_by), gather=False)
            kept = spark.read.schema(stored.schema).parquet(aside)
            sink_partitioned(kept, table.path, list(table.partition_by), dynamic=True, gather=False)
            for t in touched:
                if t["rows"] == t["hits"]:
                    folder = "/".join(f"{c}={NO_VALUE if t[c] is None else t[c]}" for c in table.partition_by)
                    sink_parquet(kept.drop(*table.partition_by).limit(0), f"{table.path}/{folder}")
        else:
            sink_parquet(cut_lineage(kept), table.path)
    after = _rows_by_part(spark, table, users)
    left = after.agg(F.sum("hits")).first()[0]
    if left:
        raise ErasureIncomplete(f"{table.name} still holds {left} rows of erased users")
    return before.join(after.select("part", F.col("rows").alias("rows_after")), "part", "left").select(
        F.lit(table.name).alias("table_name"), "part", F.col("rows").alias("rows_before"), F.col("hits").alias("rows_erased"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))


def music_tables(root: str) -> list[StoredTable]:
    """The stored music tables that name listeners, below one folder."""
    return [
        StoredTable("users", f"{root}/lake/users", "user_id", F.lit("all")),
        StoredTable("songplays", f"{root}/lake/songplays", "user_id", F.format_string("%04d-%02d", "year", "month"), ("year", "month")),
        StoredTable("log", f"{root}/log", "userId", F.coalesce(F.col("event_date").cast("string"), F.lit("undated")), ("event_date",)),
    ]


def user_erasure(spark: SparkSession, data_dir: str, user_ids: tuple[str, ...] = ERASED_USERS,
                 out_dir: str | None = None) -> DataFrame:
    """Store the lake's users and plays and the log by day, then erase listeners from all three."""
    use_utc(spark)
    root = out_dir or run_dir(spark, "user_erasure")
    music_lake_load(spark, data_dir, f"{root}/lake")
    log_dedup_by_day(spark, data_dir, f"{root}/log")
    users, plays, log = [erase_users(spark, table, list(user_ids)) for table in music_tables(root)]
    return users.union(plays).union(log)


USER_ERASURE_SQL = """
WITH fact AS (
  SELECT DISTINCT ts // 1000 AS second, p.userId, p.level, c.song_id, c.artist_id, p.sessionId, p.location, p.userAgent
  FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  WHERE p.page = 'NextSong'),
r AS (
  SELECT 'users' AS table_name, 'all' AS part, userId
  FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM play_log WHERE page = 'NextSong')
  UNION ALL SELECT 'songplays', strftime(make_timestamp(second * 1000000), '%Y-%m'), userId FROM fact
  UNION ALL SELECT 'log', strftime(make_timestamp(ts * 1000), '%Y-%m-%d'), userId
  FROM (SELECT DISTINCT ON (file_name, line_no) ts, userId FROM play_log))
SELECT table_name, part, count(*) AS rows_before, count(*) FILTER (WHERE userId IN ('1000', '1003')) AS rows_erased,
       count(*) - count(*) FILTER (WHERE userId IN ('1000', '1003')) AS rows_after
FROM r GROUP BY table_name, part
"""
