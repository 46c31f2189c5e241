"""One function per corpus job, taking the session and the tables' folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.decontamination import benchmark_overlaps
from holdfast.llm.language import identify_language, learn_profiles
from holdfast.llm.lm_score import learn_language, score_language
from holdfast.llm.mixing import mix_sources
from holdfast.llm.packing import pack_documents
from holdfast.llm.passages import repeated_passages
from holdfast.llm.quality import score_quality, train_quality
from holdfast.llm.similarity import similar_documents
from holdfast.llm.topk import search_top_k
from holdfast.llm.toxicity import learn_examples, score_toxicity
from holdfast.llm.warc import read_archives, write_archives
from holdfast.llm.whitening import whiten_vectors

# From this score on, a document is given the label.
ACCEPTED = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from.  A null
    id does not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with a quarter held out."""
    documents, labels = (_table(spark, tables_dir, n) for n in ("documents", "labels"))
    held_out = _held_out(4, 2)
    weights = train_quality(documents.where(~held_out), labels.where(~held_out))
    return score_quality(documents, weights, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with a third held out."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _held_out(3, 1)
    profiles = learn_profiles(documents.where(~held_out))
    return identify_language(documents, profiles, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, with a third held out."""
    documents, labels = (_table(spark, tables_dir, n) for n in ("documents", "labels"))
    held_out = _held_out(3, 1)
    index = learn_examples(documents.where(~held_out), labels.where(~held_out), documents)
    return score_toxicity(documents, index, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
        "nearest_examples", "cosines",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return search_top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that repeat a passage of a benchmark item."""
    return benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page and lists the records of the archives."""
    archives = write_archives(_table(spark, tables_dir, "pages"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# Shares of the training mix.  Sources have no domain of their own in the table;
# their number assigns one.
DOMAINS = ("web", "books", "news", "forums")
MIX_WEIGHTS = {
    ("web",): 0.4, ("books",): 0.25, ("news",): 0.2, ("forums",): 0.15,
    ("*", "en"): 0.55, ("*", "de"): 0.15, ("*", "fr"): 0.15, ("*", "es"): 0.15,
}


def mixed_corpus(documents: DataFrame) -> DataFrame:
    """As many tokens as the documents hold, mixed to MIX_WEIGHTS."""
    number = F.coalesce(F.regexp_extract("source", r"(\d+)$", 1).try_cast("int"), F.lit(0))
    domain = F.element_at(F.array(*map(F.lit, DOMAINS)), (number % len(DOMAINS) + 1).cast("int"))
    return mix_sources(documents.withColumn("domain", domain), ["domain", "lang", "source"], MIX_WEIGHTS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the training mix, once for each pass over them."""
    return mixed_corpus(_table(spark, tables_dir, "documents")).select("doc_id", "domain", "lang", "source", "mix_tokens", "mix_epoch")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shingle count and the group of near copies of every document."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents repeat a passage of an earlier one."""
    return repeated_passages(_table(spark, tables_dir, "documents")).drop("passage")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language-model score of every document, with a fifth held out.  The
    folder in TOKENIZER_DIR holds the tokenizer's ranks."""
    documents = _table(spark, tables_dir, "documents")
    held_out = _held_out(5, 1)
    ranks = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()
    lm = learn_language(documents.where(~held_out), ranks)
    return score_language(documents, lm).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences.  The
    folder in TOKENIZER_DIR holds the tokenizer."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    packed = pack_documents(_table(spark, tables_dir, "documents"), tokenizer, end=1, keep=["doc_id"], checksum="ids_crc32")
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


# Embeddings are whitened as whole numbers: so many steps to a unit, and far from
# zero, as counts would be.  Entries beyond the limit count as the limit.
STEPS, ORIGIN, LARGEST_ENTRY = 1024, 100_000, 2.0**40


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's first eight principal components, whitened."""
    numbers = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(
        numbers, lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY))) + ORIGIN
    )
    rows = _table(spark, tables_dir, "embeddings").where(F.coalesce(finite, F.lit(False))).select("vec_id", steps.alias("vector"))
    return whiten_vectors(rows)
