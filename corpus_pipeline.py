"""Prepare a document corpus for training: drop bad documents, near copies and benchmark leaks,
remove secrets, and encode what is left.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written before the next
stage reads it, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import bpe, decontamination, quality_rules, secret_scan, simhash
from ridepulse.llm.batches import without
from ridepulse.llm.reports import read
from ridepulse.llm.tables import saved


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all rules of the web text policy."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than a twentieth."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` brought up to date."""
    cleaned = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids, checked by decoding them again.

    ``round_trip`` tells whether the decoded text equals the document's. Columns that are already
    named like the new ones are replaced.
    """
    passed = without(docs, ["token_ids", "decoded_text", "n_tokens", "round_trip"])
    return bpe.encode_and_decode(docs, bpe.read_vocabulary()).select(
        *passed, "token_ids", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", remove_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs, _ = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
