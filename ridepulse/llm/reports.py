"""Reports on a corpus: each applies one operator to whole tables and returns a row a document.

Every job takes (spark, data_dir), where ``data_dir`` holds ``documents.parquet`` and, for the
decontamination, ``benchmark.parquet``. Tokenizer files come from the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import (
    bpe,
    decontamination,
    importance,
    language_id,
    license_scan,
    minhash,
    personal_data,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    vector_codes,
)
from ridepulse.llm.spans import count_kind, of_kinds, span_text
from ridepulse.sources.tables import table_path

SHARDS = 24
SLACK_WORDS = 2
TOKEN_LIMIT = 512


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of 13 words or more of benchmark items, and how much of them.

    ``n_near`` counts items that a document has only with words a little off their places.
    """
    found = decontamination.find_passages(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), slack=SLACK_WORDS)
    counted = found.select(
        "doc_id", "n_words", decontamination.matched_words(F.col("matches")).alias("n_hit"),
        decontamination.matched_items(F.col("matches")).alias("items"),
        F.array_distinct(F.transform("matches", lambda m: m["item_id"])).alias("all_items"))
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        (F.size("all_items") - F.size("items")).cast("long").alias("n_near"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, with their places and how their wording differs."""
    found = F.col("licenses")
    return license_scan.find_licenses(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.size(found).cast("long").alias("n_found"),
        F.concat_ws(",", F.array_sort(F.array_distinct(found["license"]))).alias("licenses"),
        F.concat_ws(",", F.transform(found, lambda f: F.concat_ws(":", f["license"], f["start"], f["end"])))
        .alias("spans"),
        F.concat_ws(" ", F.flatten(found["differences"])).alias("differences"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the known forms, their digest, and all spans."""
    spans = F.col("secrets")
    return secret_scan.find_secrets(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[count_kind(spans, kind).alias(f"n_{kind}") for kind in secret_scan.KNOWN_KINDS],
        F.sha2(span_text(of_kinds(spans, secret_scan.KNOWN_KINDS)), 256).alias("base_sha256"),
        span_text(spans).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates, named by the smallest id."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", simhash.fingerprint_hex().alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that decoding them gives."""
    vocabulary = bpe.read_vocabulary()
    return bpe.encode_and_decode(read(spark, data_dir, "documents").select("doc_id", "text"), vocabulary).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the context limit."""
    counted = token_counts.count_tokens(
        read(spark, data_dir, "documents").select("doc_id", "text"), token_counts.read_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger with the verdicts of the base rules and of the whole policy."""
    return quality_rules.quality_ledger(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.WEB_TEXT).alias("kept"), "failed_rules")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the known forms, their digest, and all spans."""
    spans = F.col("personal_data")
    return personal_data.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id", *[count_kind(spans, kind).alias(f"n_{kind}") for kind in personal_data.KNOWN_KINDS],
        F.sha2(span_text(of_kinds(spans, personal_data.KNOWN_KINDS)), 256).alias("base_sha256"),
        span_text(spans).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by a model of the documents that are not held out.

    A quarter is held out by a checksum of the id, to measure accuracy on.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place in it, with shards of nearly equal bytes."""
    shards = sharding.shard_documents(read(spark, data_dir, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, named by the smallest
    id, and whether a document is the one of its group to keep."""
    groups = minhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code of four bytes and its error, the error of all vectors with its label, and
    a digest of the codebooks."""
    codes, books = vector_codes.compress(read(spark, data_dir, "embeddings"))
    errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    same_label = codes["label"].eqNullSafe(errors["label"])
    return codes.join(errors, same_label).select(
        "vec_id", F.lower(F.hex("entries")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's weight by how much its words are like the benchmark's, and the order in which
    a twentieth of the documents is drawn by it."""
    drawn = importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
