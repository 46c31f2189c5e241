"""Envelope scanning (file name and payload out of the JSON document) and
de-duplication of repeated landings."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.documents import json_documents, json_string, only_object
from holdfast.operators.materialize import materialize

LANDING_KEY = ["job_id", "landed_at"]

# Largest number of repeated landing keys that is broadcast to drop copies
# without a shuffle of the bodies; beyond it, a shuffle de-duplication is used.
MAX_BROADCAST_DUPLICATE_KEYS = 200_000


def envelope_scan(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds is_object, file_name and payload parsed from the JSON envelope.

    is_object is false when the body is not exactly one JSON object.  file_name
    and payload are the strings at files.fileName and files.file, exactly as
    stored; they are null when the body is not an object or the field is
    missing or not a string.
    """
    body = F.col(body_col)
    documents = json_documents(body, "files: struct<fileName: variant, file: variant>")
    scanned = materialize(df, df.columns, _doc=only_object(documents, body))
    files = F.col("_doc").getField("files")
    return scanned.select(
        *df.columns, F.col("_doc").isNotNull().alias("is_object"),
        json_string(files.getField("fileName")).alias("file_name"), json_string(files.getField("file")).alias("payload"),
    )


def distinct_landings(envelopes: DataFrame, broadcast_limit: int = MAX_BROADCAST_DUPLICATE_KEYS) -> DataFrame:
    """One row per distinct (job_id, landed_at); rows equal in both are copies.

    A first pass reads only the key columns to find repeated keys.  When
    there are none, the input is returned as it is.  When their number is
    within broadcast_limit, the repeated keys, each with the file position of
    the copy to keep, are broadcast and the copies are dropped in a narrow
    filter, so no body crosses the network.  Otherwise, or when the input is
    not a file scan, a shuffle de-duplication with map-side combining is used.
    """
    try:
        located = envelopes.select(
            *LANDING_KEY,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
        _ = located.schema
    except AnalysisException:  # not a file scan
        return envelopes.dropDuplicates(LANDING_KEY)
    repeated = (
        located.groupBy(*LANDING_KEY)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("_file", "_row")).alias("_keep"))
        .where("_n > 1")
        .select(*LANDING_KEY, "_keep")
    )
    n = repeated.count()
    if n == 0:
        return envelopes
    if n > broadcast_limit:
        return envelopes.dropDuplicates(LANDING_KEY)
    tagged = envelopes.withColumn(
        "_here", F.struct(F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    ).join(F.broadcast(repeated), LANDING_KEY, "left")
    return tagged.where(F.col("_keep").isNull() | (F.col("_keep") == F.col("_here"))).drop("_keep", "_here").select(
        *envelopes.columns
    )


def keep_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of df whose key appears in keys.

    The key set is checkpointed to the session's checkpoint folder, so the
    work that chose it runs once."""
    keys = keys.select(*on).distinct().checkpoint()
    return df.join(keys, on, "left_semi")
