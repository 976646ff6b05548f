"""Listening activity: sessions, daily users, plan upgrades and estimated song reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.music import model as m
from starloom.session import cut_lineage, use_utc


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (session, user): start, end, events, plays, distinct songs, seconds and last level.

    Two plain aggregations: first per (session, user, is-play, artist, song),
    so each distinct song of a session is one row, then per session. No row
    is expanded for the distinct count, and each level combines partial
    results before its shuffle.
    """
    use_utc(spark)
    rows = m.unique_lines(m.read_log(spark, data_dir))
    is_play = (F.col("page") == m.PLAY_PAGE).alias("_play")
    last = F.struct("ts", "itemInSession", "file_name", "line_no", "level")
    parts = rows.groupBy("sessionId", "userId", is_play, "artist", "song").agg(
        F.min("ts").alias("_min"), F.max("ts").alias("_max"), F.count(F.lit(1)).alias("_n"),
        F.sum("length").alias("_len"), F.max(last).alias("_last"))
    play = F.col("_play")
    return parts.groupBy(F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")).agg(
        F.timestamp_millis(F.min("_min")).alias("started"),
        F.timestamp_millis(F.max("_max")).alias("ended"),
        F.sum("_n").cast("long").alias("events"),
        F.coalesce(F.sum(F.when(play, F.col("_n"))), F.lit(0)).cast("long").alias("plays"),
        F.count_if(play).cast("long").alias("songs"),
        F.coalesce(F.sum(F.when(play, F.col("_len"))), F.lit(0.0)).alias("seconds"),
        F.max("_last").getField("level").alias("last_level"),
    )


SESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log),
last AS (
  SELECT sessionId, userId, level FROM (
    SELECT sessionId, userId, level, row_number() OVER (
      PARTITION BY sessionId, userId ORDER BY ts DESC, itemInSession DESC, file_name DESC, line_no DESC) AS rn
    FROM r)
  WHERE rn = 1)
SELECT r.sessionId AS session_id, r.userId AS user_id, make_timestamp(min(r.ts) * 1000) AS started,
       make_timestamp(max(r.ts) * 1000) AS ended, count(*) AS events,
       count(*) FILTER (WHERE r.page = 'NextSong') AS plays,
       count(DISTINCT CASE WHEN r.page = 'NextSong' THEN struct_pack(a := r.artist, s := r.song) END) AS songs,
       coalesce(sum(r.length) FILTER (WHERE r.page = 'NextSong'), 0) AS seconds,
       any_value(last.level) AS last_level
FROM r JOIN last ON r.sessionId = last.sessionId AND r.userId = last.userId
GROUP BY r.sessionId, r.userId
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listening users and plays per UTC day (of the event) and level.

    Plays are reduced to counts per (day, level, user) first, so both
    measures come from one small second aggregation.
    """
    use_utc(spark)
    rows = m.unique_lines(m.plays(m.read_log(spark, data_dir)))
    day = F.to_date(F.timestamp_millis("ts")).alias("day")
    per_user = rows.groupBy(day, "level", "userId").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("day", "level").agg(F.count("userId").alias("active_users"),
                                                F.sum("_n").cast("long").alias("plays"))


DAILY_ACTIVE_USERS_SQL = """
WITH p AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE page = 'NextSong')
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, count(DISTINCT userId) AS active_users,
       count(*) AS plays
FROM p GROUP BY 1, 2
"""


def level_upgrades(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each row where a user's level goes from 'free' to 'paid', with the start of the free run before it.

    ``rows`` hold userId, level and the columns of the event order. The scan
    runs in two levels so that no user's rows, however many, meet in one
    task. Rows are range-partitioned on (user, event order) into balanced
    chunks; inside each chunk only the rows that open a run (first of the
    user in the chunk, or a level change) are kept. A per-user scan over those
    run openers, whose number is bounded by the user's chunks plus level
    changes, then finds upgrades and where each free run began.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in m.EVENT_ORDER]
    chunked = rows.repartitionByRange(n, F.col("userId"), *order).withColumn("_chunk", F.spark_partition_id())
    in_chunk = Window.partitionBy("userId", "_chunk").orderBy(*order)
    openers = (chunked.withColumn("_prev", F.lag("level").over(in_chunk))
               .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("level")))
               .select("userId", "level", *m.EVENT_ORDER))
    per_user = Window.partitionBy("userId").orderBy(*order)
    runs = openers.withColumn("_prev", F.lag("level").over(per_user))
    runs = runs.withColumn("_new_run", F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col("level")), 1)
                           .otherwise(0))
    runs = runs.withColumn("_run", F.sum("_new_run").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.withColumn("_run_start", F.min("ts").over(Window.partitionBy("userId", "_run")))
    runs = runs.withColumn("_prev_run_start", F.lag("_run_start").over(per_user))
    ups = runs.where((F.col("level") == "paid") & (F.col("_prev") == "free"))
    return ups.select(F.col("userId").alias("user_id"), F.timestamp_millis("ts").alias("upgraded_at"),
                      F.timestamp_millis("_prev_run_start").alias("free_since"))


def plan_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each moment a user moves from the free to the paid level, with when the free run began."""
    use_utc(spark)
    log = m.read_log(spark, data_dir)
    rows = m.unique_lines(log.where((F.col("userId") != "") & F.col("level").isNotNull()))
    return level_upgrades(rows.select("userId", "level", *m.EVENT_ORDER))


PLAN_UPGRADES_SQL = """
WITH r AS (
  SELECT DISTINCT ON (file_name, line_no) userId, level, ts, sessionId, itemInSession, file_name, line_no
  FROM play_log WHERE userId <> '' AND level IS NOT NULL),
o AS (
  SELECT *, lag(level) OVER w AS prev_level, row_number() OVER w AS rn
  FROM r WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, file_name, line_no)),
g AS (
  SELECT *, sum(CASE WHEN prev_level IS NULL OR prev_level <> level THEN 1 ELSE 0 END)
              OVER (PARTITION BY userId ORDER BY rn ROWS UNBOUNDED PRECEDING) AS grp
  FROM o),
s AS (SELECT *, min(ts) OVER (PARTITION BY userId, grp) AS run_start FROM g),
t AS (SELECT *, lag(run_start) OVER (PARTITION BY userId ORDER BY rn) AS prev_run_start FROM s)
SELECT userId AS user_id, make_timestamp(ts * 1000) AS upgraded_at, make_timestamp(prev_run_start * 1000) AS free_since
FROM t WHERE level = 'paid' AND prev_level = 'free'
"""


def approx_song_listeners(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct listeners per (artist, song) of plays, from a mergeable HLL sketch.

    Each task builds one sketch per song and the sketches merge after the
    shuffle, so a hot song costs a bounded state, never its listener list.
    Small groups stay in the sketch's exact coupon mode; large ones have a
    relative standard error of about 1.04 / sqrt(2 ** lg_config_k), 0.4% at
    the default, far inside a 5% bound.
    """
    use_utc(spark)
    rows = m.plays(m.read_log(spark, data_dir))
    sketches = rows.groupBy("artist", "song").agg(F.hll_sketch_agg("userId", lg_config_k).alias("_sk"))
    return sketches.select("artist", "song", F.hll_sketch_estimate("_sk").cast("double").alias("listeners_estimate"))


def rebuilt_sessions(rows: DataFrame, gap_ms: int = 30 * 60 * 1000, partitions: int | None = None) -> DataFrame:
    """Sessions rebuilt from event time: a user's row more than ``gap_ms`` after their previous row starts one.

    ``rows`` hold userId, the event-order columns and sessionId. No user's
    rows meet in one task: rows are range-partitioned on (user, event order)
    into balanced chunks; gaps are found inside chunks, and each chunk learns
    the last event time and the last session start of the same user's earlier
    chunks from a per-user scan over one summary row per (user, chunk).
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in m.EVENT_ORDER]
    chunked = rows.repartitionByRange(n, F.col("userId"), *order).withColumn("_chunk", F.spark_partition_id())
    # Both the chunk summaries and the rows read these chunks; range bounds are
    # sampled per read, so the assignment is written once and shared.
    chunked = cut_lineage(chunked)
    in_chunk = Window.partitionBy("userId", "_chunk").orderBy(*order)
    chunked = chunked.withColumn("_prev_ts", F.lag("ts").over(in_chunk))
    inner_start = F.col("_prev_ts").isNotNull() & (F.col("ts") - F.col("_prev_ts") > gap_ms)
    chunked = chunked.withColumn("_inner_start", inner_start)

    # One row per (user, chunk): its first and last event time and its last inner session start.
    summary = chunked.groupBy("userId", "_chunk").agg(
        F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"),
        F.max(F.when(F.col("_inner_start"), F.struct(*order))).alias("_last_inner"),
        F.min(F.struct(*order)).alias("_first_row"))
    per_user = Window.partitionBy("userId").orderBy("_chunk")
    earlier = per_user.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before_ts", F.lag("_last_ts").over(per_user))
    # The chunk's first row opens a session when nothing came before it or the gap is too long.
    summary = summary.withColumn("_opens", F.col("_before_ts").isNull()
                                 | (F.col("_first_ts") - F.col("_before_ts") > gap_ms))
    summary = summary.withColumn("_opening", F.when(F.col("_opens"), F.col("_first_row")))
    summary = summary.withColumn("_chunk_last_start", F.coalesce(F.col("_last_inner"), F.col("_opening")))
    summary = summary.withColumn("_carried", F.max("_chunk_last_start").over(earlier))
    carry = summary.select("userId", "_chunk", "_opens", "_carried")

    # Each row's session is the latest start at or before it: inside the chunk, or carried from earlier chunks.
    joined = chunked.join(carry, ["userId", "_chunk"])
    row = F.struct(*order)
    is_first = F.col("_prev_ts").isNull()
    starts_here = F.col("_inner_start") | (is_first & F.col("_opens"))
    joined = joined.withColumn("_start", F.when(starts_here, row))
    running = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    joined = joined.withColumn("_session", F.coalesce(F.max("_start").over(running), F.col("_carried")))
    return joined.groupBy(F.col("userId").alias("user_id"), F.col("_session").alias("_s")).agg(
        F.timestamp_millis(F.min("ts")).alias("started"), F.timestamp_millis(F.max("ts")).alias("ended"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("sessionId").alias("logged_sessions")).drop("_s")


def session_gaps(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions rebuilt from ``gap_minutes`` of inactivity per user, with how many logged session ids each spans.

    A rebuilt session spanning several logged ids shows sessions the service
    split; several rebuilt sessions under one logged id show sessions it kept
    open across a break.
    """
    use_utc(spark)
    log = m.read_log(spark, data_dir)
    rows = m.unique_lines(log.where(F.col("userId") != "")).select("userId", *m.EVENT_ORDER)
    return rebuilt_sessions(rows, gap_minutes * 60 * 1000)


SESSION_GAPS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (file_name, line_no) userId, ts, sessionId, itemInSession, file_name, line_no
  FROM play_log WHERE userId <> ''),
o AS (
  SELECT *, lag(ts) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, file_name, line_no) AS prev_ts
  FROM r),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, file_name, line_no
                    ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o)
SELECT userId AS user_id, make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       count(*) AS events, count(DISTINCT sessionId) AS logged_sessions
FROM s GROUP BY userId, session_no
"""


def level_periods(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Unbroken runs of one level per user: (user_id, period, level, valid_from, valid_to, is_current, plays).

    ``rows`` hold userId, level, page and the event-order columns. Rows are
    range-partitioned on (user, event order), so a busy user spreads over
    several chunks. Each chunk reduces its rows to one row per run; the scan
    per user then joins runs that continue across chunks.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) for c in m.EVENT_ORDER]
    chunked = rows.repartitionByRange(n, F.col("userId"), *order).withColumn("_chunk", F.spark_partition_id())
    in_chunk = Window.partitionBy("userId", "_chunk").orderBy(*order)
    opens = lambda w: (F.row_number().over(w) == 1) | ~F.lag("level").over(w).eqNullSafe(F.col("level"))
    upto = lambda w: w.rowsBetween(Window.unboundedPreceding, 0)
    runs = (chunked.withColumn("_opens", opens(in_chunk).cast("int"))
            .withColumn("_run", F.sum("_opens").over(upto(in_chunk)))
            .groupBy("userId", "_chunk", "_run")
            .agg(F.first("level").alias("level"), F.min("ts").alias("_from"),
                 F.count_if(F.col("page") == m.PLAY_PAGE).alias("_plays")))
    per_user = Window.partitionBy("userId").orderBy("_chunk", "_run")
    periods = (runs.withColumn("_opens", opens(per_user).cast("int"))
               .withColumn("period", F.sum("_opens").over(upto(per_user)).cast("int"))
               .groupBy("userId", "period")
               .agg(F.first("level").alias("level"), F.min("_from").alias("_from"), F.sum("_plays").alias("plays")))
    following = F.lead("_from").over(Window.partitionBy("userId").orderBy("period"))
    return periods.withColumn("_to", following).select(
        F.col("userId").alias("user_id"), "period", "level", F.timestamp_millis("_from").alias("valid_from"),
        F.timestamp_millis("_to").alias("valid_to"), F.col("_to").isNull().alias("is_current"), "plays")


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period that a user spent on one subscription level, with the plays in it."""
    use_utc(spark)
    rows = m.unique_lines(m.read_log(spark, data_dir).where(F.col("userId") != ""))
    return level_periods(rows.select("userId", "level", "page", *m.EVENT_ORDER))


USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, line_no) * FROM play_log WHERE userId <> ''),
o AS (
  SELECT *, row_number() OVER w AS rn, lag(level) OVER w AS before
  FROM r WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, file_name, line_no)),
p AS (
  SELECT *, sum(CASE WHEN rn = 1 OR before IS DISTINCT FROM level THEN 1 ELSE 0 END)
              OVER (PARTITION BY userId ORDER BY rn ROWS UNBOUNDED PRECEDING) AS period
  FROM o),
g AS (
  SELECT userId, period, any_value(level) AS level, min(ts) AS f, count(*) FILTER (WHERE page = 'NextSong') AS plays
  FROM p GROUP BY userId, period)
SELECT userId AS user_id, CAST(period AS INTEGER) AS period, level, make_timestamp(f * 1000) AS valid_from,
       make_timestamp(lead(f) OVER u * 1000) AS valid_to, lead(f) OVER u IS NULL AS is_current, plays
FROM g WINDOW u AS (PARTITION BY userId ORDER BY period)
"""


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners by the week they started in, and how many of them play in each later week.

    A listener's plays shrink to the set of their weeks before the only large
    shuffle. Weeks start on Monday, UTC; those without a returning listener
    count 0.
    """
    use_utc(spark)
    plays = m.plays(m.read_log(spark, data_dir))
    week = F.to_date(F.date_trunc("week", F.timestamp_millis("ts")))
    weeks_after = lambda late, early: F.expr(f"cast(datediff({late}, {early}) / 7 as int)")
    listeners = plays.groupBy("userId").agg(F.collect_set(week).alias("_weeks"))
    active = (listeners.select(F.array_min("_weeks").alias("cohort_week"), F.explode("_weeks").alias("_week"))
              .groupBy("cohort_week", weeks_after("_week", "cohort_week").alias("_later")).count())
    cohorts = (active.groupBy("cohort_week")
               .agg(F.map_from_entries(F.collect_list(F.struct("_later", "count"))).alias("_active"))
               .withColumn("_last", plays.agg(F.max(week)).scalar()))
    return (cohorts.select("cohort_week", "_active",
                           F.explode(F.sequence(F.lit(0), weeks_after("_last", "cohort_week"))).alias("weeks_later"))
            .select("cohort_week", "weeks_later", F.element_at("_active", F.lit(0)).alias("cohort_size"),
                    F.coalesce(F.element_at("_active", F.col("weeks_later")), F.lit(0).cast("long")).alias("active"))
            .withColumn("share", F.col("active") / F.col("cohort_size")))


LISTENER_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM play_log WHERE page = 'NextSong'),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
g AS (
  SELECT cohort_week, cohort_size,
         unnest(range(0, CAST(date_diff('day', cohort_week, (SELECT max(week) FROM w)) // 7 + 1 AS BIGINT))) AS later
  FROM s),
a AS (
  SELECT cohort_week, date_diff('day', cohort_week, week) // 7 AS later, count(*) AS active
  FROM w JOIN c USING (userId) GROUP BY ALL)
SELECT g.cohort_week, CAST(g.later AS INTEGER) AS weeks_later, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS share
FROM g LEFT JOIN a ON a.cohort_week = g.cohort_week AND a.later = g.later
"""
