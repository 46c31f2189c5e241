"""What the weekly loads got wrong and how to mend it: contacts that count in two
weeks, rows cut off as footers, and report weeks without a loadable report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.responses import job_response_fields
from holdfast.functions.text import week_text
from holdfast.operators.parse import field, nulled, split_fields
from holdfast.plans.diagnostics import landing_status, with_jobs
from holdfast.plans.hold_time import report_records, target_rows_columns, validated_reports
from holdfast.plans.jobs import FINISHED
from holdfast.plans.merge import job_order
from holdfast.sources.envelopes import LANDING_KEY, distinct_landings

REPORT = ["business_unit", "report_id"]


def cross_week_reruns(envelopes: DataFrame) -> DataFrame:
    """Pairs of report weeks under which a business unit's report has loaded the
    same contacts, as when a late rerun is stamped with a later week.

    Each contact gets the list of its weeks, which is as short as it was loaded
    often, and the pairs are counted from these lists; no rows are joined."""
    loaded = {name: column for name, column in target_rows_columns()}
    records = report_records(validated_reports(envelopes).where(F.col("status") == "ok"))
    contacts = records.where(loaded["AGENT_NAME"].isNotNull() & loaded["CONTACT_ID"].isNotNull()).select(
        *REPORT, loaded["CONTACT_ID"].alias("contact"), loaded["REPORT_START_DATE"].alias("week")
    )
    weeks = contacts.groupBy(*REPORT, "contact").agg(F.array_sort(F.collect_set("week")).alias("weeks"))

    def later(week: Column, at: Column) -> Column:
        """The week itself, paired with null, and each later one."""
        return F.transform(
            F.concat(F.array(F.lit(None).cast("string")), F.slice("weeks", at + 2, F.size("weeks"))),
            lambda second: F.struct(week.alias("first_week"), second.alias("second_week")),
        )

    pairs = weeks.select(*REPORT, F.inline(F.flatten(F.transform("weeks", later))))
    counted = pairs.groupBy(*REPORT, "first_week", "second_week").agg(F.count("*").alias("contacts")).checkpoint()
    single = counted.where("second_week IS NULL")
    first = single.select(*REPORT, "first_week", F.col("contacts").alias("first_contacts"))
    second = single.select(*REPORT, F.col("first_week").alias("second_week"), F.col("contacts").alias("second_contacts"))
    shared = counted.where("second_week IS NOT NULL").withColumnRenamed("contacts", "shared_contacts")
    return shared.join(first, [*REPORT, "first_week"]).join(second, [*REPORT, "second_week"]).select(
        *REPORT, "first_week", "second_week", "shared_contacts", "first_contacts", "second_contacts"
    )


def lost_last_rows(envelopes: DataFrame) -> DataFrame:
    """The last data rows of loadable reports without a footer, which the load cuts
    off in its place.  A last line counts as data if it has as many fields as the
    header and doesn't begin with 'Total'."""
    reports = validated_reports(distinct_landings(envelopes)).where((F.col("status") == "ok") & F.col("removed").isNotNull())
    line = F.regexp_replace(F.substring("removed", 2, 2147483647), r"\n\z", "")
    last = reports.where(line != "").withColumn("last", split_fields(line))
    data = last.where((F.size("last") == F.size("header")) & (F.get("last", 0) != "Total"))
    names = ["AGENT_NAME", "DIRECTION", "CONTACT_ID", "HOLD_TIME", "HOLDS"]
    return data.select(*LANDING_KEY, "report_id", *[nulled(field(F.col("last"), name)).alias(name.lower()) for name in names])


def report_recovery_list(report_defs: DataFrame, jobs: DataFrame, polls: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Requested report weeks without a loadable report.  Each names the latest
    finished job to download again, if there is one, with its result file's URL, the
    time until which the file exists, and the status of its last landing."""
    finished = polls.where(F.col("state") == FINISHED).groupBy("job_id").agg(F.min_by("response", "poll_seq").alias("response"))
    landed = landing_status(envelopes).groupBy("job_id").agg(
        F.max_by("status", "landed_at").alias("last_status"), F.bool_or(F.col("status") == "ok").alias("loadable")
    )
    runs = with_jobs(jobs.drop("response"), finished.join(landed, "job_id", "full")).withColumn("report_start_date", week_text(F.col("run_ts")))
    latest = F.max_by(
        F.struct("job_id", "response", "started_at", "last_status"),
        F.when(F.col("response").isNotNull(), F.struct("started_at", job_order(F.col("job_id")))),
    )
    weeks = runs.groupBy(*REPORT, "report_start_date").agg(
        F.count("*").alias("requests"), latest.alias("job"), F.coalesce(F.bool_or("loadable"), F.lit(False)).alias("loadable")
    )
    until = F.col("job.started_at") + F.make_dt_interval(days=F.col("delete_after_days"))
    return weeks.where("NOT loadable").join(report_defs.select("report_id", "delete_after_days"), "report_id", "left").select(
        *REPORT, "report_start_date", "requests", "job.job_id", job_response_fields(F.col("job.response")).getField("result_url").alias("result_url"),
        until.alias("available_until"), "job.last_status",
    )


REPORT_RECOVERY_LIST_SQL = """
WITH ok AS (SELECT DISTINCT job_id FROM landing_status WHERE status = 'ok'),
weeks AS (
    SELECT business_unit, report_id,
           strftime(CAST(run_ts AS DATE) - CAST(dayofweek(run_ts) + 7 AS INTEGER), '%Y-%m-%d') AS report_start_date,
           count(*) AS requests
    FROM report_jobs GROUP BY ALL
    HAVING count(*) FILTER (job_id IN (FROM ok)) = 0),
finished AS (
    SELECT job_id, json_extract_string(arg_min(response, poll_seq), '$.jobResult.resultFileURL') AS result_url
    FROM job_polls WHERE state = 'Finished' GROUP BY 1),
candidates AS (
    SELECT j.*, result_url, strftime(CAST(run_ts AS DATE) - CAST(dayofweek(run_ts) + 7 AS INTEGER), '%Y-%m-%d') AS report_start_date,
           (SELECT arg_max(status, landed_at) FROM landing_status l WHERE l.job_id = j.job_id) AS last_status
    FROM report_jobs j JOIN finished USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY business_unit, report_id, report_start_date
                               ORDER BY started_at DESC, CAST(job_id AS HUGEINT) DESC) = 1)
SELECT w.*, c.job_id, c.result_url, c.started_at + to_hours(24 * delete_after_days) AS available_until, c.last_status
FROM weeks w LEFT JOIN candidates c USING (business_unit, report_id, report_start_date)
LEFT JOIN report_defs d ON d.report_id = w.report_id
"""
