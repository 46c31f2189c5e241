"""Reading the landed Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads `<tables_dir>/<name>.parquet` with the table's declared schema, so
    that a drifting file schema fails instead of silently changing types."""
    return spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
