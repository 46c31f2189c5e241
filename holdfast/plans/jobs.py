"""Analytics over the reporting-API logs: job starts and status polls.

The poll log is the largest table by rows, and one busy-waiting job can
hold a large share of it.  Results that depend on the order of a job's polls
are therefore built in two steps: buckets of consecutive polls, which are
spread over tasks, are reduced to a row each, and then a job's buckets meet.
Plain counts per job combine before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.responses import job_response_fields as response_fields
from holdfast.functions.text import seconds_text, week_text
from holdfast.functions.urls import split_url

FINISHED = "Finished"
POLL_KEY = ["job_id", "poll_seq"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """The poll log with copies removed."""
    return polls.dropDuplicates(POLL_KEY)


def http_failed(status: Column) -> Column:
    return ~status.between(200, 299)


def _seconds(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, microsecond fractions kept."""
    return (F.timestamp_diff("MICROSECOND", earlier, later) / 1e6).cast("double")


def job_response_fields(polls: DataFrame) -> DataFrame:
    """Job id, state, file name and result URL parsed from each distinct poll's
    raw response; the logged state column is not used."""
    return distinct_polls(polls).select(*POLL_KEY, F.inline(F.array(response_fields(F.col("response")))))


def result_url_parts(polls: DataFrame) -> DataFrame:
    """Each distinct non-empty result URL split into protocol, domain with
    port, and path with query and fragment."""
    urls = job_response_fields(polls).where(F.col("result_url") != "").select(F.col("result_url").alias("url"))
    return urls.distinct().select("url", F.inline(F.array(split_url(F.col("url")))))


def result_url_hosts(polls: DataFrame) -> DataFrame:
    """Per download domain, the number of distinct jobs whose responses carry
    a result URL on it."""
    fields = job_response_fields(polls).where(F.col("result_url") != "")
    hosts = fields.select("job_id", split_url(F.col("result_url")).getField("domain").alias("domain"))
    return hosts.groupBy("domain").agg(F.countDistinct("job_id").alias("jobs"))


# A job's polls are handled in buckets of so many consecutive numbers, so that one
# with a large share of all polls is spread over tasks.
BUCKET_SIZE = 100_000


def bucketed_polls(polls: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """The poll log with copies removed, partitioned by job and bucket."""
    bucket = F.floor(F.col("poll_seq") / F.lit(bucket_size))
    return polls.withColumn("bucket", bucket).repartition("job_id", "bucket").dropDuplicates(["job_id", "bucket", "poll_seq"])


def _before_deadline(polls: DataFrame, timeout_s: int) -> DataFrame:
    """Bucketed polls that the wait loop sees under a deadline of timeout_s seconds
    after each job's first poll: strictly before the deadline, the first poll always."""
    job = Window.partitionBy("job_id")
    starts = polls.groupBy("job_id", "bucket").agg(F.min("polled_at").alias("at"), F.min("poll_seq").alias("seq")).select(
        "job_id", "bucket", F.min("at").over(job).alias("_start"), F.min("seq").over(job).alias("_first")
    )
    deadline = F.col("_start") + F.make_dt_interval(secs=F.lit(timeout_s))
    return polls.join(starts, ["job_id", "bucket"]).where((F.col("polled_at") < deadline) | (F.col("poll_seq") == F.col("_first")))


def _first_finished_or_last(polls: DataFrame, columns: list[str]) -> DataFrame:
    """Per job of bucketed polls: the given columns of its first Finished poll, or
    else of its last poll, as `poll`; whether it is Finished; and the number of polls
    up to it.  Each bucket is reduced to one row before a job's buckets meet."""
    is_finished = F.when(F.col("state") == FINISHED, F.col("poll_seq"))
    in_bucket = Window.partitionBy("job_id", "bucket")
    poll = F.struct("poll_seq", *columns)
    buckets = polls.withColumn("_finish", F.min(is_finished).over(in_bucket)).groupBy("job_id", "bucket").agg(
        F.min_by(poll, is_finished).alias("finish"), F.max_by(poll, "poll_seq").alias("last"),
        F.count("*").alias("polls"), F.count_if(F.col("poll_seq") <= F.col("_finish")).alias("polls_to_finish"),
    )
    with_finish = F.when(F.col("finish").isNotNull(), F.col("bucket"))
    jobs = buckets.groupBy("job_id").agg(
        F.min_by(F.struct("bucket", "finish", "polls_to_finish"), with_finish).alias("first"), F.max_by("last", "bucket").alias("last"),
        F.collect_list(F.struct("bucket", "polls")).alias("counts"),
    )
    finished = F.col("first").isNotNull()
    whole = F.filter("counts", lambda c: ~finished | (c["bucket"] < F.col("first.bucket")))
    up_to = F.aggregate(whole, F.coalesce(F.col("first.polls_to_finish"), F.lit(0).cast("long")), lambda n, c: n + c["polls"])
    return jobs.select("job_id", F.coalesce("first.finish", "last").alias("poll"), finished.alias("finished"), up_to.alias("polls"))


def job_outcome(polls: DataFrame, timeout_s: int = 300, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Per job, the poll the wait loop returns: the first eligible Finished
    poll, else the last eligible poll; polls counts eligible polls up to and
    including it."""
    narrow = polls.select("job_id", "poll_seq", "polled_at", "state")
    eligible = _before_deadline(bucketed_polls(narrow, bucket_size), timeout_s)
    return _first_finished_or_last(eligible, ["polled_at", "state"]).select(
        "job_id", F.col("poll.poll_seq").alias("outcome_seq"), F.col("poll.polled_at").alias("outcome_at"), "poll.state", "finished", "polls"
    )


def job_state_changes(polls: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Each poll whose state differs from the job's previous poll (the state
    before the first poll is ''); null equals null and differs from text.

    A job's polls are cut into buckets of bucket_size consecutive poll_seq
    values, and the previous state is taken within the bucket by a window
    over (job, bucket).  The first poll of a bucket takes the last state of
    the job's nearest earlier bucket, from a small per-bucket summary, so a
    job with very many polls is spread over many tasks."""
    bucket = F.floor(F.col("poll_seq") / F.lit(bucket_size))
    distinct = distinct_polls(polls).withColumn("_b", bucket)
    w = Window.partitionBy("job_id", "_b").orderBy("poll_seq")
    lagged = distinct.withColumn("_prev", F.lag("state").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    ends = distinct.groupBy("job_id", "_b").agg(F.max_by("state", "poll_seq").alias("_end"))
    carried = ends.select(
        "job_id", "_b", F.lag("_end", 1, "").over(Window.partitionBy("job_id").orderBy("_b")).alias("_carry")
    )
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return lagged.join(carried, ["job_id", "_b"]).where(~F.col("state").eqNullSafe(prev)).select(
        "job_id",
        "poll_seq",
        seconds_text("polled_at").alias("polled_at_text"),
        "http_status",
        "state",
    )


def timeout_sweep(polls: DataFrame, timeouts: list[int] = (60, 300, 900, 3600, 86400)) -> DataFrame:
    """How many jobs finish under each deadline.

    A job finishes under a deadline exactly when its earliest Finished poll
    is eligible, so one pass computes that poll's delay after the first
    poll, and each deadline is then a comparison: one aggregate per job and
    one per deadline, whatever the number of deadlines.
    """
    fin = F.col("state") == FINISHED
    per_job = distinct_polls(polls).groupBy("job_id").agg(
        F.min("polled_at").alias("_start"),
        F.min(F.when(fin, F.col("polled_at"))).alias("_fin_at"),
        F.min_by(fin, F.col("poll_seq")).alias("_first_finished"),
    )
    delay = F.when(F.col("_first_finished"), F.lit(-1.0)).otherwise(_seconds(F.col("_fin_at"), F.col("_start")))
    swept = per_job.select(delay.alias("_delay"), F.explode(F.array(*[F.lit(int(t)) for t in timeouts])).alias("timeout_seconds"))
    done = F.col("_delay").isNotNull() & (F.col("_delay") < F.col("timeout_seconds"))
    return swept.groupBy("timeout_seconds").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(done).alias("finished"),
    ).select(
        F.col("timeout_seconds").cast("int"),
        "jobs",
        "finished",
        (F.col("jobs") - F.col("finished")).alias("timed_out"),
    )


def _first_finished(polls: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Per job with a Finished poll: its earliest Finished poll's time and
    response, and the number of distinct polls up to it."""
    response = F.when(F.col("state") == FINISHED, F.col("response")).alias("response")
    narrow = polls.select("job_id", "poll_seq", "polled_at", "state", response, "report_id")
    found = _first_finished_or_last(bucketed_polls(narrow, bucket_size), ["polled_at", "response", "report_id"])
    return found.where("finished").select(
        "job_id", F.col("poll.polled_at").alias("finished_at"), F.col("poll.response").alias("_response"),
        F.col("poll.report_id").alias("_poll_report_id"), "polls",
    )


def job_latency(jobs: DataFrame, polls: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Start-to-finish and finish-to-landing seconds per finished job."""
    started = jobs.where(F.col("job_id").isNotNull()).select("job_id", "report_id", "started_at")
    landed = envelopes.groupBy("job_id").agg(F.min("landed_at").alias("first_landed_at"))
    joined = started.join(_first_finished(polls), "job_id").join(landed, "job_id", "left")
    return joined.select(
        "job_id",
        "report_id",
        "started_at",
        "finished_at",
        "first_landed_at",
        _seconds(F.col("finished_at"), F.col("started_at")).alias("seconds_to_finish"),
        _seconds(F.col("first_landed_at"), F.col("finished_at")).alias("seconds_to_land"),
        "polls",
    )


def missing_downloads(polls: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Finished jobs without any landed envelope, with the result URL of the
    first Finished poll."""
    fin = _first_finished(polls)
    landed = envelopes.select("job_id")
    return fin.join(landed, "job_id", "left_anti").select(
        "job_id",
        F.col("_poll_report_id").alias("report_id"),
        "finished_at",
        response_fields(F.col("_response")).getField("result_url").alias("result_url"),
    )


def failed_job_starts(jobs: DataFrame) -> DataFrame:
    """Job-start requests that returned no job or a non-2xx status."""
    return jobs.where(http_failed(F.col("http_status")) | F.col("job_id").isNull()).select(
        "request_id",
        "report_id",
        "business_unit",
        week_text(F.col("run_ts")).alias("report_start_date"),
        "started_at",
        "http_status",
        F.col("response").alias("error"),
    )


def poll_http_errors(polls: DataFrame) -> DataFrame:
    """Per job with failed polls: counts, distinct failing codes and the
    first failure time."""
    failed = http_failed(F.col("http_status"))
    per_job = distinct_polls(polls).groupBy("job_id").agg(
        F.count_if(failed).alias("error_polls"),
        F.count(F.lit(1)).alias("polls"),
        F.sort_array(F.collect_set(F.when(failed, F.col("http_status")))).alias("statuses"),
        F.min(F.when(failed, F.col("polled_at"))).alias("first_error_at"),
    )
    return per_job.where(F.col("error_polls") > 0)


def poll_rate_by_job(polls: DataFrame) -> DataFrame:
    """Polling load per job: polls, time span and polls per minute."""
    per_job = distinct_polls(polls).groupBy("job_id").agg(
        F.first("report_id").alias("report_id"),
        F.count(F.lit(1)).alias("polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
    )
    span = _seconds(F.col("last_polled_at"), F.col("first_polled_at"))
    return per_job.select(
        "job_id",
        "report_id",
        "polls",
        "first_polled_at",
        "last_polled_at",
        span.alias("span_seconds"),
        F.when(span != 0, F.col("polls") / (span / 60)).alias("polls_per_minute"),
    )


def unfinished_jobs(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Started jobs that never reached Finished, with how they ended."""
    per_job = distinct_polls(polls).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.max_by(F.col("state"), F.when(F.col("state").isNotNull(), F.col("poll_seq"))).alias("last_state"),
        F.max("polled_at").alias("last_polled_at"),
        F.count_if(F.col("state") == FINISHED).alias("_fin"),
        F.count_if(F.col("state") == "Failed").alias("_failed"),
        F.count_if(F.col("state") == "Cancelled").alias("_cancelled"),
    )
    started = jobs.where(F.col("job_id").isNotNull()).select("job_id", "report_id", "business_unit")
    joined = started.join(per_job, "job_id", "left").where(F.coalesce(F.col("_fin"), F.lit(0)) == 0)
    polls_n = F.coalesce(F.col("polls"), F.lit(0)).cast("bigint")
    ending = (
        F.when(F.col("_failed") > 0, "failed")
        .when(F.col("_cancelled") > 0, "cancelled")
        .when(polls_n == 0, "never_polled")
        .otherwise("open")
    )
    return joined.select(
        "job_id", "report_id", "business_unit", polls_n.alias("polls"), "last_state", "last_polled_at",
        ending.alias("ending"),
    )


def api_error_rates(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Per day and call kind: calls, HTTP failures, rate limits and server
    errors.  Each side is aggregated on its own before the union."""

    def rates(df: DataFrame, kind: str, ts: str) -> DataFrame:
        s = F.col("http_status")
        return df.groupBy(F.to_date(F.col(ts)).alias("day")).agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(http_failed(s)).alias("failed"),
            F.count_if(s == 429).alias("rate_limited"),
            F.count_if(s.between(500, 599)).alias("server_errors"),
        ).select("day", F.lit(kind).alias("kind"), "calls", "failed", "rate_limited", "server_errors")

    return rates(jobs, "start", "started_at").unionByName(rates(distinct_polls(polls), "status", "polled_at"))


def job_start_requests(report_defs: DataFrame) -> DataFrame:
    """The start request of each active report template: the endpoint path
    and the form body."""
    body = F.concat(
        F.lit("filetype="), F.col("file_type"),
        F.lit("&includeHeaders="), F.when(F.col("include_headers"), "true").otherwise("false"),
        F.lit("&deleteAfter="), F.col("delete_after_days").cast("string"),
    )
    return report_defs.where(F.col("active")).select(
        "report_id", F.concat(F.lit("report-jobs/"), F.col("report_id")).alias("path"), body.alias("form_body")
    )


def report_week_reruns(jobs: DataFrame) -> DataFrame:
    """Business unit, report and week combinations started more than once."""
    started = jobs.where(F.col("job_id").isNotNull()).withColumn("report_start_date", week_text(F.col("run_ts")))
    grouped = started.groupBy("business_unit", "report_id", "report_start_date").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sort_array(F.collect_list(F.struct("run_ts", "job_id"))).alias("_runs"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )
    return grouped.where(F.col("jobs") >= 2).select(
        "business_unit", "report_id", "report_start_date", "jobs",
        F.transform(F.col("_runs"), lambda r: r.getField("job_id")).alias("job_ids"),
        "first_run_ts", "last_run_ts",
    )


def missed_weekly_runs(jobs: DataFrame, report_defs: DataFrame) -> DataFrame:
    """Weeks in which an active report that a business unit runs has no
    successfully started job.

    The calendar is the Sundays between the first and last stamped week,
    taken from two scalar subqueries; each (business unit, report) pair
    expands into its weeks in place, so the work grows with pairs times
    weeks, the size of the answer's domain, and no join pairs up rows.
    """
    stamped = jobs.withColumn("_week", F.to_date(week_text(F.col("run_ts"))))
    active = report_defs.where(F.col("active")).select("report_id")
    pairs = stamped.select("business_unit", "report_id").distinct().join(active, "report_id")
    lo = stamped.select(F.min("_week")).scalar()
    hi = stamped.select(F.max("_week")).scalar()
    calendar = F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    ran = stamped.where(F.col("job_id").isNotNull()).select("business_unit", "report_id", "_week").distinct()
    grid = pairs.select("business_unit", "report_id", F.explode(calendar).alias("_week"))
    return grid.join(ran, ["business_unit", "report_id", "_week"], "left_anti").select(
        "business_unit", "report_id", F.date_format("_week", "yyyy-MM-dd").alias("report_start_date")
    )


# DuckDB statements of the same results over the landed logs, used by the
# tests as independent checks.  The report week is the Sunday on or before
# the run date, minus seven days (DuckDB numbers Sunday 0).

_POLLS = "(SELECT DISTINCT ON (job_id, poll_seq) * FROM job_polls)"
_WEEK = "strftime(CAST(run_ts AS DATE) - CAST(dayofweek(run_ts) + 7 AS INTEGER), '%Y-%m-%d')"

JOB_RESPONSE_FIELDS_SQL = f"""
SELECT job_id, poll_seq,
       json_extract_string(CASE WHEN json_valid(response) AND json_type(CASE WHEN json_valid(response) THEN response END) = 'OBJECT' THEN response END,
            '$.jobResult.jobId') AS response_job_id,
       json_extract_string(CASE WHEN json_valid(response) AND json_type(CASE WHEN json_valid(response) THEN response END) = 'OBJECT' THEN response END,
            '$.jobResult.state') AS state,
       json_extract_string(CASE WHEN json_valid(response) AND json_type(CASE WHEN json_valid(response) THEN response END) = 'OBJECT' THEN response END,
            '$.jobResult.fileName') AS file_name,
       json_extract_string(CASE WHEN json_valid(response) AND json_type(CASE WHEN json_valid(response) THEN response END) = 'OBJECT' THEN response END,
            '$.jobResult.resultFileURL') AS result_url
FROM {_POLLS}
"""

_URLS = f"""(SELECT DISTINCT job_id, result_url AS url FROM ({JOB_RESPONSE_FIELDS_SQL}) f
             WHERE result_url <> '')"""

RESULT_URL_PARTS_SQL = f"""
SELECT url,
       coalesce(regexp_extract(url, '^([^:/]+)://([^/]*)(.*)$', 1, 's'), '') AS protocol,
       coalesce(regexp_extract(url, '^([^:/]+)://([^/]*)(.*)$', 2, 's'), '') AS domain,
       coalesce(regexp_extract(url, '^([^:/]+)://([^/]*)(.*)$', 3, 's'), '') AS path
FROM (SELECT DISTINCT url FROM {_URLS})
"""

RESULT_URL_HOSTS_SQL = f"""
SELECT regexp_extract(url, '^([^:/]+)://([^/]*)(.*)$', 2, 's') AS domain, count(DISTINCT job_id) AS jobs
FROM {_URLS} GROUP BY 1
"""

JOB_OUTCOME_SQL = f"""
WITH p AS (SELECT *, min(polled_at) OVER (PARTITION BY job_id) AS start,
                  min(poll_seq) OVER (PARTITION BY job_id) AS first_seq FROM {_POLLS}),
e AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY poll_seq) AS n FROM p
      WHERE polled_at < start + INTERVAL 300 SECOND OR poll_seq = first_seq),
f AS (SELECT job_id, min(poll_seq) FILTER (WHERE state = 'Finished') AS fin, max(poll_seq) AS last FROM e GROUP BY 1)
SELECT e.job_id, e.poll_seq AS outcome_seq, e.polled_at AS outcome_at, e.state, f.fin IS NOT NULL AS finished,
       CAST(e.n AS BIGINT) AS polls
FROM e JOIN f ON e.job_id = f.job_id AND e.poll_seq = coalesce(f.fin, f.last)
"""

JOB_STATE_CHANGES_SQL = f"""
SELECT job_id, poll_seq, strftime(polled_at, '%Y-%m-%d %H:%M:%S') AS polled_at_text, http_status, state
FROM (SELECT *, lag(state, 1, '') OVER (PARTITION BY job_id ORDER BY poll_seq) AS prev FROM {_POLLS})
WHERE state IS DISTINCT FROM prev
"""

TIMEOUT_SWEEP_SQL = f"""
WITH p AS (SELECT *, min(polled_at) OVER (PARTITION BY job_id) AS start,
                  min(poll_seq) OVER (PARTITION BY job_id) AS first_seq FROM {_POLLS}),
t AS (SELECT unnest([60, 300, 900, 3600, 86400]) AS timeout_seconds),
j AS (SELECT DISTINCT job_id FROM p)
SELECT CAST(t.timeout_seconds AS INTEGER) AS timeout_seconds, count(*) AS jobs,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.job_id = j.job_id AND p.state = 'Finished'
            AND (p.polled_at < p.start + to_seconds(t.timeout_seconds) OR p.poll_seq = p.first_seq))) AS finished,
       count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p WHERE p.job_id = j.job_id AND p.state = 'Finished'
            AND (p.polled_at < p.start + to_seconds(t.timeout_seconds) OR p.poll_seq = p.first_seq))) AS timed_out
FROM t, j GROUP BY 1
"""

_FIRST_FINISHED = f"""(SELECT job_id, report_id, polled_at AS finished_at, response, n AS polls FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY poll_seq) AS n,
           min(poll_seq) FILTER (WHERE state = 'Finished') OVER (PARTITION BY job_id) AS fin
    FROM {_POLLS}) WHERE poll_seq = fin)"""

JOB_LATENCY_SQL = f"""
SELECT j.job_id, j.report_id, j.started_at, f.finished_at, l.first_landed_at,
       epoch_us(f.finished_at) / 1e6 - epoch_us(j.started_at) / 1e6 AS seconds_to_finish,
       (epoch_us(l.first_landed_at) - epoch_us(f.finished_at)) / 1e6 AS seconds_to_land,
       CAST(f.polls AS BIGINT) AS polls
FROM report_jobs j JOIN {_FIRST_FINISHED} f ON j.job_id = f.job_id
LEFT JOIN (SELECT job_id, min(landed_at) AS first_landed_at FROM envelopes GROUP BY 1) l ON l.job_id = j.job_id
"""

MISSING_DOWNLOADS_SQL = f"""
SELECT f.job_id, f.report_id, f.finished_at,
       json_extract_string(CASE WHEN json_valid(f.response) AND json_type(CASE WHEN json_valid(f.response) THEN f.response END) = 'OBJECT' THEN f.response END,
            '$.jobResult.resultFileURL') AS result_url
FROM {_FIRST_FINISHED} f WHERE f.job_id NOT IN (SELECT job_id FROM envelopes)
"""

FAILED_JOB_STARTS_SQL = f"""
SELECT request_id, report_id, business_unit, {_WEEK} AS report_start_date, started_at, http_status,
       response AS error
FROM report_jobs WHERE http_status NOT BETWEEN 200 AND 299 OR job_id IS NULL
"""

POLL_HTTP_ERRORS_SQL = f"""
SELECT job_id, count(*) FILTER (WHERE http_status NOT BETWEEN 200 AND 299) AS error_polls, count(*) AS polls,
       list(DISTINCT http_status ORDER BY http_status) FILTER (WHERE http_status NOT BETWEEN 200 AND 299) AS statuses,
       min(polled_at) FILTER (WHERE http_status NOT BETWEEN 200 AND 299) AS first_error_at
FROM {_POLLS} GROUP BY 1 HAVING count(*) FILTER (WHERE http_status NOT BETWEEN 200 AND 299) > 0
"""

POLL_RATE_BY_JOB_SQL = f"""
SELECT job_id, any_value(report_id) AS report_id, count(*) AS polls, min(polled_at) AS first_polled_at,
       max(polled_at) AS last_polled_at,
       (epoch_us(max(polled_at)) - epoch_us(min(polled_at))) / 1e6 AS span_seconds,
       CASE WHEN max(polled_at) <> min(polled_at)
            THEN count(*) / ((epoch_us(max(polled_at)) - epoch_us(min(polled_at))) / 1e6 / 60) END AS polls_per_minute
FROM {_POLLS} GROUP BY 1
"""

UNFINISHED_JOBS_SQL = f"""
SELECT j.job_id, j.report_id, j.business_unit, coalesce(p.polls, 0) AS polls, p.last_state, p.last_polled_at,
       CASE WHEN p.failed > 0 THEN 'failed' WHEN p.cancelled > 0 THEN 'cancelled'
            WHEN coalesce(p.polls, 0) = 0 THEN 'never_polled' ELSE 'open' END AS ending
FROM report_jobs j LEFT JOIN (
  SELECT job_id, count(*) AS polls, arg_max(state, poll_seq) FILTER (WHERE state IS NOT NULL) AS last_state,
         max(polled_at) AS last_polled_at, count(*) FILTER (WHERE state = 'Finished') AS fin,
         count(*) FILTER (WHERE state = 'Failed') AS failed, count(*) FILTER (WHERE state = 'Cancelled') AS cancelled
  FROM {_POLLS} GROUP BY 1) p ON p.job_id = j.job_id
WHERE j.job_id IS NOT NULL AND coalesce(p.fin, 0) = 0
"""

API_ERROR_RATES_SQL = f"""
SELECT CAST(started_at AS DATE) AS day, 'start' AS kind, count(*) AS calls,
       count(*) FILTER (WHERE http_status NOT BETWEEN 200 AND 299) AS failed,
       count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors
FROM report_jobs GROUP BY 1
UNION ALL
SELECT CAST(polled_at AS DATE), 'status', count(*),
       count(*) FILTER (WHERE http_status NOT BETWEEN 200 AND 299),
       count(*) FILTER (WHERE http_status = 429),
       count(*) FILTER (WHERE http_status BETWEEN 500 AND 599)
FROM {_POLLS} GROUP BY 1
"""

JOB_START_REQUESTS_SQL = """
SELECT report_id, 'report-jobs/' || report_id AS path,
       'filetype=' || file_type || '&includeHeaders=' || CASE WHEN include_headers THEN 'true' ELSE 'false' END
       || '&deleteAfter=' || CAST(delete_after_days AS VARCHAR) AS form_body
FROM report_defs WHERE active
"""

REPORT_WEEK_RERUNS_SQL = f"""
SELECT business_unit, report_id, {_WEEK} AS report_start_date, count(*) AS jobs,
       list(job_id ORDER BY run_ts, job_id) AS job_ids, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts
FROM report_jobs WHERE job_id IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

MISSED_WEEKLY_RUNS_SQL = f"""
WITH s AS (SELECT *, CAST({_WEEK} AS DATE) AS week FROM report_jobs),
pairs AS (SELECT DISTINCT s.business_unit, s.report_id FROM s JOIN report_defs d
          ON d.report_id = s.report_id WHERE d.active),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS week FROM s)
SELECT p.business_unit, p.report_id, strftime(w.week, '%Y-%m-%d') AS report_start_date
FROM pairs p, weeks w
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.business_unit = p.business_unit AND s.report_id = p.report_id
                  AND s.week = w.week AND s.job_id IS NOT NULL)
"""
