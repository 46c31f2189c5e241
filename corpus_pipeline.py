"""The training corpus, from raw documents to the final mix.

Each stage takes the documents that the stage before it kept.  Its result is
written as Parquet and read back, so that a lost executor costs at most one
stage.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import without_benchmark
from holdfast.llm.jobs import mixed_corpus
from holdfast.llm.passages import without_repeated_passages
from holdfast.llm.similarity import one_of_each_group
from holdfast.llm.store import saved
from holdfast.llm.toxicity import learn_examples, without_toxic


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are near toxic examples."""
    return without_toxic(docs, learn_examples(docs, _table(spark, sf_dir, "labels"), docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: texts that share 80 % of
    their runs of five words."""
    return one_of_each_group(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has."""
    return without_repeated_passages(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    return without_benchmark(docs, _table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources to their target weights."""
    return mixed_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = _table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
