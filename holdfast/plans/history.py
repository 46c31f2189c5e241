"""The whole history of each report as one typed table with all its columns.

A column's type must fit all reports of a template.  Each value allows some types;
as bits, these combine over values, reports and tasks in any order, so one aggregate
over all landings gives every column's type and shows which columns are empty.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import week_text
from holdfast.operators.parse import BOOLEAN_WORDS, _SPACED_INTEGER, _SPACED_NUMBER, nulled
from holdfast.plans.archive import archived_landings
from holdfast.plans.hold_time import validated_reports
from holdfast.sources.envelopes import LANDING_KEY, distinct_landings, keep_keys

# In order of preference; any value is a string.
TYPES = ["bigint", "double", "boolean", "string"]
TABLES_AT_ONCE = 8


def allowed_types(value: Column) -> Column:
    """The types that a non-null value fits, as the bits 1, 2, 4 and 8 for TYPES."""
    fits = [
        value.rlike(_SPACED_INTEGER) & F.trim(value).try_cast("bigint").isNotNull(),
        value.rlike(_SPACED_NUMBER), value.isin(BOOLEAN_WORDS), F.lit(True),
    ]
    return reduce(lambda bits, fit: bits + fit, [F.when(fit, 1 << bit).otherwise(0) for bit, fit in enumerate(fits)])


def _typed(value: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.lower(value) == "true"
    return value if kind == "string" else F.trim(value).cast(kind)


def column_types(reports: DataFrame) -> DataFrame:
    """Per report template and column name: the number of landings with the column
    and the type of its values over all of them, null without any value.  reports has
    report_id, names and records."""

    def summary(at: Column) -> Column:
        values = F.filter(F.transform("records", lambda r: nulled(F.get(r, at))), lambda v: v.isNotNull())
        bits = F.aggregate(values, F.lit(15), lambda bits, v: bits.bitwiseAND(allowed_types(v)))
        return F.struct(F.get("names", at).alias("column_name"), F.when(F.size(values) > 0, bits).alias("bits"))

    columns = reports.select("report_id", F.inline(F.transform(F.sequence(F.lit(0), F.size("names") - 1), summary)))
    bits = F.bit_and("bits")
    kind = reduce(lambda rest, i: F.when(bits.bitwiseAND(1 << i) > 0, TYPES[i]).otherwise(rest), [2, 1, 0], F.when(bits > 0, "string"))
    return columns.groupBy("report_id", "column_name").agg(F.count("*").alias("landings"), kind.alias("data_type"))


def write_report_tables(envelopes: DataFrame, report_defs: DataFrame, path: str) -> DataFrame:
    """Writes the records of all archived landings to one table per report template,
    `<path>/tables/<report_id>`, and returns what they hold.

    A table has the business unit and report week of each record and every column
    that is filled anywhere, under its upper-case name.  Templates without headers
    are left out.  The result has a row per template and column, empty ones too;
    values are counted in the tables as read back.
    """
    spark = envelopes.sparkSession
    named = report_defs.where("include_headers = false").select("report_id")
    landed = keep_keys(distinct_landings(envelopes), archived_landings(envelopes), LANDING_KEY).join(named, "report_id", "left_anti")
    parsed = validated_reports(landed).select(
        "report_id", "business_unit", week_text(F.col("run_ts")).alias("report_week"), F.col("target_names").alias("names"), "records"
    )
    parsed.write.partitionBy("report_id").parquet(f"{path}/parsed")
    reports = spark.read.schema(parsed.schema).parquet(f"{path}/parsed")
    types = column_types(reports).checkpoint()
    tables: dict[str, list[tuple[str, str]]] = {}
    for report_id, name, kind in types.where("data_type IS NOT NULL").select("report_id", "column_name", "data_type").collect():
        tables.setdefault(report_id, []).append((name, kind))  # as many as templates have columns

    def write(report_id: str) -> DataFrame:
        def value(name: str, kind: str) -> Column:
            return _typed(nulled(F.get("record", (F.array_position("names", name) - 1).cast("int"))), kind).alias(name)

        columns = sorted(tables[report_id])
        records = reports.where(F.col("report_id") == report_id).select("business_unit", "report_week", "names", F.explode("records").alias("record"))
        # A column that the report has no value for gives position -1, which is null.
        records.select("business_unit", "report_week", *[value(*c) for c in columns]).write.parquet(f"{path}/tables/{report_id}")
        table = spark.read.parquet(f"{path}/tables/{report_id}")
        cells = [
            F.struct(F.lit(n).alias("column_name"), (F.col(f"`{n}`") + 0.0 if k == "double" else F.col(f"`{n}`")).cast("string").alias("value"))
            for n, k in columns
        ]
        return table.select(F.lit(report_id).alias("report_id"), F.inline(F.array(*cells)))

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        cells = list(pool.map(write, sorted(tables)))
    none = spark.createDataFrame([], "report_id string, column_name string, value string")
    counted = reduce(DataFrame.unionByName, cells, none).groupBy("report_id", "column_name").agg(
        F.count("value").alias("filled"), F.count_distinct("value").alias("distinct_values")
    )
    records = reports.groupBy("report_id").agg(F.sum(F.size("records")).alias("records"))
    return types.join(records, "report_id").join(counted, ["report_id", "column_name"], "left").select(
        "report_id", "column_name", "landings", "records", F.coalesce("filled", F.lit(0)).alias("filled"), "data_type",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )
