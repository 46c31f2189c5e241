"""Analytics over the hold-time warehouse table.

Every aggregate here is keyed by week, agent, contact or load batch and is
built from functions with partial (map-side) aggregation, so a hot agent
such as the queue pseudo-agent, which holds a large share of all rows,
is combined inside each input task before the shuffle and never lands
whole in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = "REPORT_START_DATE"
SIX_COLUMNS = ["AGENT_NAME", "DIRECTION", "MEDIA_TYPE_NAME", "CONTACT_ID", "HOLD_TIME", "HOLDS"]


def weekly_agent_hold_totals(warehouse: DataFrame) -> DataFrame:
    """Per week and agent: rows, distinct contacts, holds, hold time and the
    mean seconds per hold."""
    totals = warehouse.groupBy(WEEK, "AGENT_NAME").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("CONTACT_ID").alias("contacts"),
        F.sum("HOLDS").cast("bigint").alias("holds"),
        F.sum("HOLD_TIME").cast("double").alias("hold_time"),
    )
    return totals.withColumn(
        "seconds_per_hold",
        F.when(F.col("holds") != 0, F.col("hold_time") / F.col("holds")).cast("double"),
    )


def top_hold_agents_per_week(warehouse: DataFrame, k: int = 10) -> DataFrame:
    """Per week, the k agents with the most hold time, ties by name.

    The rank filter is a row_number limit, which the optimizer turns into a
    per-partition group limit before the shuffle, so each week moves at most
    k rows per task whatever the number of agents.
    """
    totals = warehouse.groupBy(WEEK, "AGENT_NAME").agg(F.sum("HOLD_TIME").cast("double").alias("hold_time"))
    w = Window.partitionBy(WEEK).orderBy(F.col("hold_time").desc(), F.col("AGENT_NAME").asc())
    return (
        totals.where(F.col("hold_time").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(WEEK, F.col("rank").cast("int"), "AGENT_NAME", "hold_time")
    )


def agent_hold_trend(warehouse: DataFrame) -> DataFrame:
    """Each agent's weekly hold time against its previous week with data.

    The window runs over the weekly totals, one row per agent and week, so
    even the busiest agent contributes one row per week to its partition.
    """
    totals = warehouse.groupBy(WEEK, "AGENT_NAME").agg(F.sum("HOLD_TIME").cast("double").alias("hold_time"))
    w = Window.partitionBy("AGENT_NAME").orderBy(WEEK)
    return totals.select(
        "AGENT_NAME",
        WEEK,
        "hold_time",
        F.lag(WEEK).over(w).alias("prev_week"),
        F.lag("hold_time").over(w).alias("prev_hold_time"),
    ).withColumn("change", F.col("hold_time") - F.col("prev_hold_time"))


def weekly_hold_time_percentiles(warehouse: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hold time per week,
    over rows with a hold time and at least one hold.

    percentile_approx keeps a mergeable sketch per task; with the default
    accuracy the rank error is at most n / 10000.
    """
    rows = warehouse.where(F.col("HOLD_TIME").isNotNull() & (F.col("HOLDS") > 0))
    q = F.percentile_approx("HOLD_TIME", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(WEEK).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        WEEK,
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_contacts_per_week(warehouse: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct contacts per week."""
    return warehouse.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("CONTACT_ID", rsd).cast("double").alias("contacts"),
    )


def _row_fingerprint(cols: list[str]):
    """Two independent 64-bit hashes of a row, null flags included so that
    a null in one column never equals a value in another."""
    flags = [F.col(c).isNull() for c in cols]
    h1 = F.xxhash64(*[F.col(c) for c in cols], *flags)
    h2 = F.xxhash64(F.lit("second"), *[F.col(c) for c in cols], *flags)
    return h1, h2


def warehouse_rerun_batches(warehouse: DataFrame) -> DataFrame:
    """Weeks loaded by two or more batches, with the number of batches that
    repeat an earlier batch of the week row for row.

    A batch's multiset of rows is summarised by its row count and the sums of
    two 64-bit row hashes (exact decimal sums, so order and partitioning do
    not matter).  Equal multisets give equal summaries; different ones
    collide with probability about 2^-128.  No pair of batches is ever
    formed: a window over (week, summary) numbers the batches that share a
    summary.
    """
    h1, h2 = _row_fingerprint(SIX_COLUMNS)
    batches = warehouse.groupBy(WEEK, "LOAD_DATE").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )
    same = Window.partitionBy(WEEK, "_n", "_h1", "_h2").orderBy("LOAD_DATE")
    marked = batches.withColumn("_repeat", F.row_number().over(same) > 1)
    per_week = marked.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sort_array(F.collect_list("LOAD_DATE")).alias("load_dates"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count_if("_repeat").alias("repeated_batches"),
    )
    return per_week.where(F.col("batches") >= 2)


def warehouse_exact_duplicates(warehouse: DataFrame) -> DataFrame:
    """Row values stored two or more times, equal in all eight columns."""
    return (
        warehouse.groupBy(*warehouse.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def warehouse_load_batches(warehouse: DataFrame) -> DataFrame:
    """One summary row per load batch (LOAD_DATE, week)."""
    return warehouse.groupBy("LOAD_DATE", WEEK).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("AGENT_NAME").alias("agents"),
        F.count_if(F.col("CONTACT_ID").isNull()).alias("null_contact"),
        F.count_if(F.col("MEDIA_TYPE_NAME").isNull()).alias("null_media"),
        F.sum("HOLDS").cast("bigint").alias("holds"),
        F.sum("HOLD_TIME").cast("double").alias("hold_time"),
    )


def repeated_contacts(warehouse: DataFrame) -> DataFrame:
    """Contacts on two or more warehouse rows of one week."""
    return (
        warehouse.where(F.col("CONTACT_ID").isNotNull())
        .groupBy(WEEK, "CONTACT_ID")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("LOAD_DATE").alias("batches"),
            F.countDistinct("AGENT_NAME").alias("agents"),
        )
        .where(F.col("rows") >= 2)
    )


def agent_seen_range(warehouse: DataFrame) -> DataFrame:
    """Per exact agent name: first and last week, weeks seen and rows."""
    return warehouse.groupBy("AGENT_NAME").agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.countDistinct(WEEK).alias("weeks"),
        F.count(F.lit(1)).alias("rows"),
    )


def already_loaded_weeks(new_rows: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Weeks of a new load that the warehouse already holds, with the new and
    stored row counts and the number of stored batches.  Both sides are
    reduced to one row per week before the join."""
    new = new_rows.groupBy(WEEK).agg(F.count(F.lit(1)).alias("new_rows"))
    stored = warehouse.groupBy(WEEK).agg(
        F.count(F.lit(1)).alias("warehouse_rows"),
        F.countDistinct("LOAD_DATE").alias("warehouse_batches"),
    )
    return new.join(stored, WEEK, "inner")


# DuckDB statements of the same results over the warehouse table, used by
# the tests as independent checks.

WEEKLY_AGENT_HOLD_TOTALS_SQL = """
SELECT REPORT_START_DATE, AGENT_NAME, count(*) AS rows,
       count(DISTINCT CONTACT_ID) AS contacts,
       CAST(sum(HOLDS) AS BIGINT) AS holds, CAST(sum(HOLD_TIME) AS DOUBLE) AS hold_time,
       CASE WHEN sum(HOLDS) <> 0 THEN sum(HOLD_TIME) / sum(HOLDS) END AS seconds_per_hold
FROM hold_time_warehouse GROUP BY 1, 2
"""

TOP_HOLD_AGENTS_PER_WEEK_SQL = """
SELECT REPORT_START_DATE, CAST(rank AS INTEGER) AS rank, AGENT_NAME, hold_time FROM (
  SELECT *, row_number() OVER (PARTITION BY REPORT_START_DATE
                               ORDER BY hold_time DESC, AGENT_NAME ASC) AS rank
  FROM (SELECT REPORT_START_DATE, AGENT_NAME, CAST(sum(HOLD_TIME) AS DOUBLE) AS hold_time
        FROM hold_time_warehouse GROUP BY 1, 2) t
  WHERE hold_time IS NOT NULL) r
WHERE rank <= 10
"""

AGENT_HOLD_TREND_SQL = """
SELECT AGENT_NAME, REPORT_START_DATE, hold_time,
       lag(REPORT_START_DATE) OVER w AS prev_week,
       lag(hold_time) OVER w AS prev_hold_time,
       hold_time - lag(hold_time) OVER w AS change
FROM (SELECT REPORT_START_DATE, AGENT_NAME, CAST(sum(HOLD_TIME) AS DOUBLE) AS hold_time
      FROM hold_time_warehouse GROUP BY 1, 2) t
WINDOW w AS (PARTITION BY AGENT_NAME ORDER BY REPORT_START_DATE)
"""

WAREHOUSE_RERUN_BATCHES_SQL = """
WITH batch AS (
  SELECT REPORT_START_DATE, LOAD_DATE, count(*) AS n,
         list(row_to_json(struct_pack(a := AGENT_NAME, d := DIRECTION, m := MEDIA_TYPE_NAME,
                                      c := CONTACT_ID, h := HOLD_TIME, o := HOLDS))::VARCHAR
              ORDER BY row_to_json(struct_pack(a := AGENT_NAME, d := DIRECTION, m := MEDIA_TYPE_NAME,
                                               c := CONTACT_ID, h := HOLD_TIME, o := HOLDS))::VARCHAR) AS content
  FROM hold_time_warehouse GROUP BY 1, 2),
marked AS (
  SELECT b.*, EXISTS (SELECT 1 FROM batch e WHERE e.REPORT_START_DATE = b.REPORT_START_DATE
                      AND e.LOAD_DATE < b.LOAD_DATE AND e.content = b.content) AS repeated
  FROM batch b)
SELECT REPORT_START_DATE, count(*) AS batches, list(LOAD_DATE ORDER BY LOAD_DATE) AS load_dates,
       CAST(sum(n) AS BIGINT) AS rows, count(*) FILTER (WHERE repeated) AS repeated_batches
FROM marked GROUP BY 1 HAVING count(*) >= 2
"""

WAREHOUSE_EXACT_DUPLICATES_SQL = """
SELECT LOAD_DATE, REPORT_START_DATE, AGENT_NAME, DIRECTION, MEDIA_TYPE_NAME, CONTACT_ID, HOLD_TIME, HOLDS,
       count(*) AS copies
FROM hold_time_warehouse GROUP BY ALL HAVING count(*) >= 2
"""

WAREHOUSE_LOAD_BATCHES_SQL = """
SELECT LOAD_DATE, REPORT_START_DATE, count(*) AS rows, count(DISTINCT AGENT_NAME) AS agents,
       count(*) FILTER (WHERE CONTACT_ID IS NULL) AS null_contact,
       count(*) FILTER (WHERE MEDIA_TYPE_NAME IS NULL) AS null_media,
       CAST(sum(HOLDS) AS BIGINT) AS holds, CAST(sum(HOLD_TIME) AS DOUBLE) AS hold_time
FROM hold_time_warehouse GROUP BY 1, 2
"""

REPEATED_CONTACTS_SQL = """
SELECT REPORT_START_DATE, CONTACT_ID, count(*) AS rows, count(DISTINCT LOAD_DATE) AS batches,
       count(DISTINCT AGENT_NAME) AS agents
FROM hold_time_warehouse WHERE CONTACT_ID IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

AGENT_SEEN_RANGE_SQL = """
SELECT AGENT_NAME, min(REPORT_START_DATE) AS first_week, max(REPORT_START_DATE) AS last_week,
       count(DISTINCT REPORT_START_DATE) AS weeks, count(*) AS rows
FROM hold_time_warehouse GROUP BY 1
"""
