"""Importance resampling: draw the documents whose word n-grams look most like a target's.

Word n-grams are hashed into buckets. A bucket's gain is the logarithm of how much more often the
target holds it than the corpus, and a document's weight is the sum of its n-grams' gains. Gumbel
noise made from the id is added, so that taking the highest scores samples without replacement in
proportion to the likelihood ratio, and repeats exactly.

Texts are handled a batch at a time: they are joined with a sentinel between them, one regex pass
finds the words of all, and n-grams that would reach over a sentinel are masked before counting.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.batches import add_columns_at_once, forget_others
from ridepulse.llm.tables import saved

BUCKETS = 10_000
LONGEST = 3  # words of an n-gram
SENTINEL = b"\0"
# Lower-cases A-Z and turns the sentinel, where a text holds it, into a separator like any other.
LOWER = bytes([32, *range(1, 65), *range(97, 123), *range(91, 256)])
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+|\0")  # bytes from 0x80 on are those of letters and signs beyond ASCII
BYTES_AT_ONCE = 1 << 22


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts, the number of its text, and each text's words."""
    words = WORDS.findall(SENTINEL.join([(text or "").encode().translate(LOWER) for text in texts]))
    at = np.flatnonzero(np.fromiter(map(SENTINEL.__eq__, words), bool, len(words)))
    text_of = np.searchsorted(at, np.arange(len(words)))
    real = np.ones(len(words), bool)
    real[at] = False
    spaced = [b" " + word for word in words]
    sums = list(map(crc32, words))
    buckets, owners = [], []
    for n in range(1, LONGEST + 1):
        if n > 1:  # the checksum of a longer n-gram goes on from that of its beginning
            sums = list(map(crc32, spaced[n - 1:], sums))
            real = real[:-1] & real_words[n - 1:]
        else:
            real_words = real
        hashed = np.fromiter(sums, np.int64, len(sums))
        buckets.append(hashed[real] % BUCKETS)
        owners.append(text_of[:len(sums)][real])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(text_of[real_words], minlength=len(texts))


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts of about ``BYTES_AT_ONCE`` together; a longer text is a run of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > BYTES_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


def bucket_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(bucket, n): how many n-grams of all texts fall into each bucket; empty buckets have no row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for group in _groups(batch.column(0).to_pylist()):
                total += np.bincount(ngrams(group)[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = docs.select(text_column).mapInArrow(run, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of the target's share of each bucket to the corpus's, rounded
    down. One is added to every bucket, so that none is empty. Takes two results of
    ``bucket_counts``, of at most ``BUCKETS`` rows each."""
    s, t = ({row.bucket: row.n for row in counts.collect()} for counts in (corpus, target))
    total_s, total_t = sum(s.values()) + BUCKETS, sum(t.values()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t.get(b, 0) + 1) * total_s / ((s.get(b, 0) + 1) * total_t)))
                     for b in range(BUCKETS)])


def with_weights(docs: DataFrame, gains: np.ndarray, text_column: str = "text") -> DataFrame:
    """Each document with ``n_words``, ``n_features`` (its n-grams) and ``weight``, the sum of their
    gains; null texts and texts without words have zeros."""
    def start():
        def weigh(texts: list[str | None]) -> list[tuple]:
            rows = []
            for group in _groups(texts):
                buckets, owners, words = ngrams(group)
                features = np.bincount(owners, minlength=len(group))
                weights = np.bincount(owners, gains[buckets], len(group)).astype(np.int64)  # whole numbers
                rows += zip(words.tolist(), features.tolist(), weights.tolist())
            return rows
        return weigh

    return add_columns_at_once(docs, "n_words long, n_features long, weight long", start, text_column)


def gumbel_noise(id_column: str, seed: int = 42) -> Column:
    """Thousandths of standard Gumbel noise that depends on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row for each document: its id, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, 1 for the document drawn first and null for those not drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, by the highest score, then
    the smaller id. Repeated rows are documents of their own, and rows without an id share one
    noise. With an empty target every text counts by how rare its n-grams are in the corpus.
    """
    gains = bucket_gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))
    weighed = with_weights(docs.select(id_column, text_column), gains, text_column)
    scored, _ = saved(weighed.select(
        id_column, "n_words", "n_features", "weight", (F.col("weight") + gumbel_noise(id_column, seed)).alias("score")),
        "scores")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100

    # A row's place in the sorted table: its place in its part, after the rows of the parts before.
    ordered, _ = saved(scored.orderBy(eligible.desc(), F.desc("score"), id_column)
                       .withColumn("place", F.monotonically_increasing_id()), "ranking")
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).count().orderBy("part").collect()  # a row for each part
    before, offsets = 0, []
    for size in sizes:
        offsets.append((size["part"], before))
        before += size["count"]
    starts = F.broadcast(docs.sparkSession.createDataFrame(offsets, "part long, start long"))
    rank = F.col("start") + row + 1
    return ordered.join(starts, part == F.col("part")).select(
        id_column, "n_words", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))
