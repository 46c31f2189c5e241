"""Diagnostics of landed reports: decoding, headers, column types, names,
archive names, reruns and the run funnel.

Per-report facts (header, column statistics, record counts) are computed
on the report's own row with higher-order array functions, so they need no
shuffle; only their small results are grouped or de-duplicated.  Row-level
outputs start from distinct landings, which drops copies without moving
report bodies across the network.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.text import (
    NULL_WORDS,
    dated_file_name,
    replace_second_comma,
    underscore_file_name,
    week_text,
    whole_seconds,
)
from holdfast.operators.parse import (
    BOOLEAN_WORDS,
    TARGET_COLUMNS,
    _SPACED_INTEGER,
    _SPACED_NUMBER,
    decode_envelopes,
    field,
    is_null_word,
    nulled,
)
from holdfast.plans.hold_time import ENVELOPE_KEYS, hold_time_load, report_records, validated_reports
from holdfast.plans.jobs import FINISHED, distinct_polls
from holdfast.sources.envelopes import LANDING_KEY, distinct_landings, envelope_scan

RAW_FIELDS = ["raw_agent_name", "raw_direction", "raw_media_type_name", "raw_contact_id", "raw_hold_time", "raw_holds"]


def landing_status(envelopes: DataFrame) -> DataFrame:
    """Status of each distinct landing: job_id, landed_at, report_id, status.

    Every row is validated where it lies; copies give equal statuses, so
    only the four small columns are de-duplicated."""
    return validated_reports(envelopes).select(*LANDING_KEY, "report_id", "status").dropDuplicates(LANDING_KEY)


def envelope_fields(envelopes: DataFrame) -> DataFrame:
    """File name and base64 payload of each distinct landing."""
    return envelope_scan(distinct_landings(envelopes)).select(*LANDING_KEY, "file_name", "payload")


def report_text(envelopes: DataFrame) -> DataFrame:
    """Decoded CSV text of each distinct landing and the footer suffix cut
    from it."""
    return decode_envelopes(distinct_landings(envelopes), keep_body=False).select(*LANDING_KEY, "text", "removed")


def parsed_rows(envelopes: DataFrame) -> DataFrame:
    """Records of each distinct landing with decodable text and a clean
    header: the six hold-time fields as text, null words read as missing."""
    reports = validated_reports(distinct_landings(envelopes))
    clean = reports.where(F.col("has_text") & ~F.col("duplicate_header") & ~F.col("long_row"))
    records = report_records(clean)
    return records.select(
        *LANDING_KEY,
        "record_no",
        *[nulled(F.col(c)).alias(c[len("raw_"):]) for c in RAW_FIELDS],
    )


def write_validation(envelopes: DataFrame, path: str) -> DataFrame:
    """Writes the status of each distinct landing, with the body unless it is
    'ok', and returns what was written.  The quarantine is the part of the table
    with loadable = false."""
    reports = validated_reports(distinct_landings(envelopes), keep_body=True)
    ok = F.col("status") == "ok"
    rows = reports.select(*ENVELOPE_KEYS, "status", F.when(~ok, F.col("body")).alias("body"), ok.alias("loadable"))
    rows.write.partitionBy("loadable").parquet(path)
    return envelopes.sparkSession.read.schema(rows.schema).parquet(path)


def quarantine_summary(validated: DataFrame) -> DataFrame:
    """Quarantined landings per report week, status, report and business unit;
    open_jobs counts those jobs that have no loadable landing at all."""
    loaded = validated.where("loadable").select("job_id").distinct().withColumn("loaded", F.lit(True))
    rows = validated.where("not loadable").drop("body").join(loaded, "job_id", "left")
    return rows.groupBy(week_text(F.col("run_ts")).alias("report_start_date"), "status", "report_id", "business_unit").agg(
        F.count("*").alias("envelopes"),
        F.count_distinct(F.when(F.col("loaded").isNull(), F.col("job_id"))).alias("open_jobs"),
        F.max("landed_at").alias("last_landed_at"),
    )


def report_headers(envelopes: DataFrame) -> DataFrame:
    """One row per header field of each distinct landing with text."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("has_text"))
    return reports.select(*LANDING_KEY, F.posexplode("header").alias("_pos", "raw_name")).select(
        *LANDING_KEY,
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_name",
        F.translate("raw_name", " ", "_").alias("archive_name"),
        F.upper(F.translate("raw_name", " ", "_")).alias("target_name"),
    )


def column_stats() -> Column:
    """Array with one struct per header column of a parsed report: position,
    raw name, inferred type and number of non-null values; null for a report
    without a header.  The statistics are folded over the report's record
    array on its own row."""

    def stats(i: Column) -> Column:
        def value(r):
            return F.get(r, i)

        def present(r):
            return ~is_null_word(value(r))

        n = F.size("records")
        non_null = F.size(F.filter("records", present))
        all_int = F.forall(
            "records",
            lambda r: present(r) & value(r).rlike(_SPACED_INTEGER) & F.trim(value(r)).try_cast("bigint").isNotNull(),
        )
        all_bool = F.forall("records", lambda r: present(r) & value(r).isin(BOOLEAN_WORDS))
        all_number = F.forall("records", lambda r: ~present(r) | value(r).rlike(_SPACED_NUMBER))
        kind = (
            F.when((n > 0) & all_int, "bigint")
            .when(all_number, "double")
            .when((n > 0) & all_bool, "boolean")
            .otherwise("string")
        )
        return F.struct(
            (i + 1).cast("int").alias("position"),
            F.get("header", i).alias("raw_name"),
            kind.alias("inferred_type"),
            non_null.cast("bigint").alias("non_null"),
        )

    positions = F.sequence(F.lit(0), F.size("header") - 1)
    return F.when(F.size("header") > 0, F.transform(positions, stats))


def _column_stats(reports: DataFrame) -> DataFrame:
    """One row per header column of each report, from column_stats."""
    return reports.select(*LANDING_KEY, F.inline_outer(column_stats())).where(F.col("position").isNotNull())


def report_column_types(envelopes: DataFrame) -> DataFrame:
    """Type of every header column of each report, inferred from its values."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("has_text"))
    return _column_stats(reports)


def report_empty_columns(envelopes: DataFrame) -> DataFrame:
    """Header columns that are null in every record of their report."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("has_text"))
    return _column_stats(reports).where(F.col("non_null") == 0).select(*LANDING_KEY, "position", "raw_name")


def dropped_report_rows(envelopes: DataFrame) -> DataFrame:
    """Records of loadable reports that the load drops for a missing agent
    name, with the field as written and the parsed contact id."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("status") == "ok")
    records = report_records(reports)
    return records.where(nulled(F.col("raw_agent_name")).isNull()).select(
        *LANDING_KEY,
        "record_no",
        F.coalesce(F.col("raw_agent_name"), F.lit("")).alias("raw_field"),
        nulled(F.col("raw_contact_id")).cast("bigint").alias("contact_id"),
    )


def load_reconciliation(envelopes: DataFrame) -> DataFrame:
    """Per loadable landing: records, loaded and dropped rows and whether a
    footer was cut."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("status") == "ok")
    has_agent = F.size(F.filter("records", lambda r: ~is_null_word(field(r, "AGENT_NAME"))))
    return reports.select(
        *LANDING_KEY,
        "report_id",
        week_text(F.col("run_ts")).alias("report_start_date"),
        F.size("records").cast("bigint").alias("records"),
        has_agent.cast("bigint").alias("loaded"),
        (F.size("records") - has_agent).cast("bigint").alias("dropped"),
        F.col("removed").isNotNull().alias("footer_removed"),
    )


def report_schema_drift(envelopes: DataFrame) -> DataFrame:
    """Normalised header layouts per report template, with how many jobs used
    each and when."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("has_text"))
    signed = reports.select("report_id", "job_id", "run_ts", F.array_join("target_names", ",").alias("signature"))
    return signed.groupBy("report_id", "signature").agg(
        F.countDistinct("job_id").alias("jobs"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )


def report_week_stamp(envelopes: DataFrame) -> DataFrame:
    """Report week and load time of each landed job, from its run time."""
    jobs = envelopes.groupBy("job_id").agg(F.min("run_ts").alias("run_ts"))
    return jobs.select(
        "job_id",
        "run_ts",
        week_text(F.col("run_ts")).alias("report_start_date"),
        whole_seconds(F.col("run_ts")).alias("load_date"),
    )


def archive_file_name(envelopes: DataFrame) -> DataFrame:
    """Archive file name of each distinct landing with a file name."""
    scanned = envelope_scan(distinct_landings(envelopes)).where(F.col("file_name").isNotNull())
    return scanned.select(
        *LANDING_KEY,
        "file_name",
        dated_file_name(underscore_file_name(F.col("file_name")), week_text(F.col("run_ts"))).alias("archive_name"),
    )


def archive_name_collisions(envelopes: DataFrame) -> DataFrame:
    """Archive names produced by two or more jobs."""
    named = archive_file_name(envelopes).select("archive_name", "job_id").distinct()
    grouped = named.groupBy("archive_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.sort_array(F.collect_list("job_id")).alias("job_ids")
    )
    return grouped.where(F.col("jobs") >= 2)


def null_word_counts(envelopes: DataFrame) -> DataFrame:
    """Per report template, hold-time column and null word: fields holding it.

    Fields count under every header with the column's name.  Each report emits
    only its null fields, as (column, word) pairs, and the counts are combined
    map-side before the shuffle."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("has_text"))

    def name(at: Column) -> Column:
        return F.get("target_names", at)

    def pairs(at: Column) -> Column:
        words = F.transform("records", lambda r: F.coalesce(F.get(r, at), F.lit("")))
        return F.transform(F.filter(words, lambda w: w.isin(NULL_WORDS)), lambda w: F.struct(name(at).alias("column"), w.alias("word")))

    positions = F.filter(F.sequence(F.lit(0), F.size("target_names")), lambda at: name(at).isin(TARGET_COLUMNS))
    exploded = reports.select("report_id", F.inline(F.flatten(F.transform(positions, pairs))))
    return exploded.groupBy("report_id", "column", "word").agg(F.count(F.lit(1)).alias("fields"))


def agent_name_repair(envelopes: DataFrame) -> DataFrame:
    """Each distinct raw agent name of loadable reports and its repaired form."""
    reports = validated_reports(distinct_landings(envelopes)).where(F.col("status") == "ok")
    names = report_records(reports).select(nulled(F.col("raw_agent_name")).alias("raw_name"))
    return names.where(F.col("raw_name").isNotNull()).distinct().select(
        "raw_name", replace_second_comma(F.col("raw_name")).alias("repaired_name")
    )


def agent_name_quality(envelopes: DataFrame) -> DataFrame:
    """Formatting problems of each distinct loaded agent name."""
    names = hold_time_load(envelopes).groupBy(F.col("AGENT_NAME").alias("agent_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    n = F.col("agent_name")
    return names.select(
        "agent_name",
        "rows",
        n.rlike(r"^[ \t\r\n]|[ \t\r\n]$").alias("edge_space"),
        (F.instr(n, "  ") > 0).alias("double_space"),
        (F.length(n) - F.length(F.replace(n, F.lit(","), F.lit("")))).cast("int").alias("commas"),
        n.rlike(r"[\r\n]").alias("line_break"),
        n.rlike(r"[^\x{0}-\x{7F}]").alias("non_ascii"),
        F.length(n).cast("int").alias("n_chars"),
    )


def duplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Jobs landed more than once, and whether all their bodies are equal.

    Bodies are compared through their SHA-256 digests and lengths, so only
    fixed-size values are shuffled."""
    digest = F.sha2(F.col("body"), 256)
    per_job = envelopes.groupBy("job_id").agg(
        F.first("report_id").alias("report_id"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("landed_at").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        (F.min(digest) == F.max(digest)).alias("_same_digest"),
        (F.min(F.length("body")) == F.max(F.length("body"))).alias("_same_length"),
    )
    return per_job.where(F.col("rows") >= 2).select(
        "job_id", "report_id", "rows", "landings", "first_landed_at", "last_landed_at",
        (F.col("_same_digest") & F.col("_same_length")).alias("same_body"),
    )


def report_size_profile(envelopes: DataFrame, report_defs: DataFrame) -> DataFrame:
    """Per report template: landings, body bytes, parsed records and share of
    all landings, templates without landings included."""
    reports = validated_reports(distinct_landings(envelopes), keep_body=True)
    clean = F.col("has_text") & ~F.col("duplicate_header") & ~F.col("long_row")
    per_landing = reports.select(
        "report_id",
        F.octet_length("body").cast("bigint").alias("_bytes"),
        F.when(clean, F.size("records")).cast("bigint").alias("_records"),
    )
    per_report = per_landing.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.sum("_bytes").alias("body_bytes"),
        F.max("_bytes").alias("max_body_bytes"),
        F.sum("_records").alias("records"),
    )
    joined = report_defs.select("report_id", "report_name").join(per_report, "report_id", "left")
    landings = F.coalesce(F.col("landings"), F.lit(0)).cast("bigint")
    # One row per template: the whole-table window spans a fixed, small set.
    all_landings = F.sum(landings).over(Window.partitionBy())
    return joined.select(
        "report_id",
        "report_name",
        landings.alias("landings"),
        F.coalesce(F.col("body_bytes"), F.lit(0)).cast("bigint").alias("body_bytes"),
        F.col("max_body_bytes"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.when(all_landings > 0, landings / all_landings).otherwise(F.lit(0.0)).alias("share"),
    )


def _job_flags(polls: DataFrame, envelopes: DataFrame) -> DataFrame:
    """One row per job_id seen in polls or envelopes: finished, landed and
    loadable flags."""
    finished = (
        distinct_polls(polls).where(F.col("state") == FINISHED).select("job_id").distinct()
        .withColumn("finished", F.lit(True))
    )
    landed = validated_reports(envelopes).groupBy("job_id").agg(
        F.lit(True).alias("landed"), F.bool_or(F.col("status") == "ok").alias("loadable")
    )
    return finished.join(landed, "job_id", "full")


def with_jobs(starts: DataFrame, facts: DataFrame) -> DataFrame:
    """Job starts with what is known of their jobs.  Failed starts have no job and
    stay out of the join, where their nulls would all meet in one task."""
    started = starts.where(F.col("job_id").isNotNull()).join(facts, "job_id", "left")
    return started.unionByName(starts.where(F.col("job_id").isNull()), allowMissingColumns=True)


def weekly_run_status(jobs: DataFrame, polls: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per business unit, report and week: how far its runs got."""
    stamped = jobs.withColumn("report_start_date", week_text(F.col("run_ts")))
    flagged = with_jobs(stamped, _job_flags(polls, envelopes))

    def jobs_with(flag: str) -> Column:
        return F.countDistinct(F.when(F.coalesce(F.col(flag), F.lit(False)), F.col("job_id")))

    return flagged.groupBy("business_unit", "report_id", "report_start_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("job_id").alias("started"),
        jobs_with("finished").alias("finished"),
        jobs_with("landed").alias("landed"),
        jobs_with("loadable").alias("loadable"),
    )


def expired_downloads(envelopes: DataFrame, jobs: DataFrame, report_defs: DataFrame) -> DataFrame:
    """Landings made after their result file was due for deletion.

    The deadline test needs only keys and times, so it runs before any
    report is decoded; only the expired landings are validated."""
    keys = envelopes.select(*LANDING_KEY).distinct()
    started = jobs.where(F.col("job_id").isNotNull()).select("job_id", "report_id", "started_at")
    defs = report_defs.select("report_id", "delete_after_days")
    expired = (
        keys.join(started, "job_id")
        .join(defs, "report_id")
        .where(F.col("landed_at") > F.col("started_at") + F.make_dt_interval(days=F.col("delete_after_days")))
    )
    late = envelopes.join(expired.select(*LANDING_KEY), LANDING_KEY, "left_semi")
    status = landing_status(late).select(*LANDING_KEY, (F.col("status") == "ok").alias("ok"))
    return expired.join(status, LANDING_KEY).select(
        "job_id", "landed_at", "report_id", "started_at", "delete_after_days", "ok"
    )


def orphan_envelopes(envelopes: DataFrame, jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Landings that no started job, or no finished poll, accounts for."""
    keys = envelopes.select(*LANDING_KEY, "report_id").dropDuplicates(LANDING_KEY)
    started = jobs.where(F.col("job_id").isNotNull()).select("job_id").distinct().withColumn("_started", F.lit(True))
    finished = (
        distinct_polls(polls).where(F.col("state") == FINISHED).select("job_id").distinct()
        .withColumn("_finished", F.lit(True))
    )
    joined = keys.join(started, "job_id", "left").join(finished, "job_id", "left")
    reason = F.when(F.col("_started").isNull(), "no_start").when(F.col("_finished").isNull(), "no_finish")
    return joined.select(*LANDING_KEY, "report_id", reason.alias("reason")).where(F.col("reason").isNotNull())


# DuckDB statements of some of these results, used by the tests as
# independent checks.

REPORT_WEEK_STAMP_SQL = """
SELECT job_id, min(run_ts) AS run_ts,
       strftime(CAST(min(run_ts) AS DATE) - CAST(dayofweek(min(run_ts)) + 7 AS INTEGER), '%Y-%m-%d')
           AS report_start_date,
       date_trunc('second', min(run_ts)) AS load_date
FROM envelopes GROUP BY 1
"""

ENVELOPE_SCAN_SQL = """
SELECT job_id, landed_at,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.files.fileName') = 'VARCHAR'
            THEN json_extract_string(body, '$.files.fileName') END AS file_name,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.files.file') = 'VARCHAR'
            THEN json_extract_string(body, '$.files.file') END AS payload
FROM (SELECT DISTINCT ON (job_id, landed_at) * FROM envelopes)
"""

ARCHIVE_FILE_NAME_SQL = """
SELECT job_id, landed_at, file_name,
       regexp_extract(replace(file_name, ' ', '_'), '^(.*_)', 1, 's')
       || strftime(CAST(run_ts AS DATE) - CAST(dayofweek(run_ts) + 7 AS INTEGER), '%Y-%m-%d') || '.csv'
           AS archive_name
FROM (SELECT job_id, landed_at, run_ts,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.files.fileName') = 'VARCHAR'
                  THEN json_extract_string(body, '$.files.fileName') END AS file_name
      FROM (SELECT DISTINCT ON (job_id, landed_at) * FROM envelopes))
WHERE file_name IS NOT NULL
"""

DUPLICATE_ENVELOPES_SQL = """
SELECT job_id, any_value(report_id) AS report_id, count(*) AS rows, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT body) = 1 AS same_body
FROM envelopes GROUP BY 1 HAVING count(*) >= 2
"""

ORPHAN_ENVELOPES_SQL = """
SELECT DISTINCT job_id, landed_at, report_id,
       CASE WHEN job_id NOT IN (SELECT job_id FROM report_jobs WHERE job_id IS NOT NULL) THEN 'no_start'
            ELSE 'no_finish' END AS reason
FROM envelopes e
WHERE job_id NOT IN (SELECT job_id FROM report_jobs WHERE job_id IS NOT NULL)
   OR job_id NOT IN (SELECT job_id FROM job_polls WHERE state = 'Finished')
"""
