"""Find passages of benchmark items in training documents with a positional inverted index.

The index is kept in segments. A segment covers a run of documents and stores, for each of their
terms, the positions at which the term occurs. Segments are rows, so they are spread over the
cluster, can be written as a table and be searched again for the next benchmark.

A benchmark passage is looked up from its rarest term. Each list, shifted back by its term's
place in the passage, holds the positions at which the passage would have to begin. Intersecting
the lists from the shortest on leaves the exact phrases, and allowing each term to lie a few words
off its place leaves the passages that were edited slightly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from ridepulse.llm.batches import forget_others
from ridepulse.llm.spans import joined
from ridepulse.llm.tables import saved, without_ids

SEGMENT_BYTES = 4 << 20
BLOCK_BYTES = 32 << 20  # benchmark text searched, and held by a task, at a time
WINDOW = 13
GAP = 64  # free positions between documents, so that no passage spans two

# Bytes of words after A-Z are lower-cased: digits, a-z and everything beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

SEGMENT_FIELDS = "terms array<binary>, first_posting binary, positions binary, first_word binary, n_words binary"
MATCH_FIELDS = "place int, n_words long, matches array<struct<item_id: string, start: int, end: int, exact: boolean>>"


def words_of(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and how many each text has."""
    data = b"\0".join((text or "").encode() for text in texts) + b"\0"
    raw = _LOWER[np.frombuffer(data, np.uint8)]
    inside = _IN_WORD[raw]
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    ends = np.flatnonzero(inside & ~np.concatenate([inside[1:], [False]])) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])])
    lengths = np.fromiter((len((text or "").encode()) + 1 for text in texts), np.int64, len(texts))
    return words, np.diff(np.searchsorted(begins, np.concatenate([[0], np.cumsum(lengths)])))


def index_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Segments of the index, one row each.

    ``ids`` are a segment's documents, ``first_word`` and ``n_words`` their first positions and
    lengths in words. The positions of ``terms[i]`` are ``positions[first_posting[i]:
    first_posting[i + 1]]``, ascending. Numbers are packed as little-endian 32-bit integers. Null
    and empty texts have no words; repeated rows are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        for batch in batches:
            texts = batch.column(text_column).to_pylist()
            at = 0
            while at < len(texts):
                until, size = at, 0
                while until < len(texts) and (until == at or size + len(texts[until] or "") <= SEGMENT_BYTES):
                    size += len(texts[until] or "")
                    until += 1
                yield _segment(batch.column(id_column).slice(at, until - at), texts[at:until])
                at = until

    ids = StructField("ids", ArrayType(docs.schema[id_column].dataType))
    return docs.select(id_column, text_column).mapInArrow(
        run, StructType([ids, *StructType.fromDDL(SEGMENT_FIELDS)])).withColumn(
        "segment", F.monotonically_increasing_id())


def _segment(ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    words, n_words = words_of(texts)
    first_word = np.concatenate([[0], np.cumsum(n_words[:-1] + GAP)])
    positions = np.arange(len(words)) + np.repeat(np.arange(len(texts)) * GAP, n_words)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    first_posting = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))])
    packed = [np.asarray(x, "<i4").tobytes() for x in (first_posting, positions[order], first_word, n_words)]
    one = np.array([0, 1], np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
         pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary),
         *[pa.array([x], pa.binary()) for x in packed]],
        names=["ids", "terms", "first_posting", "positions", "first_word", "n_words"])


@dataclass
class Passages:
    """Windows of benchmark items: ``terms`` of all items, and each window's item, length and
    term numbers (filled up with -1)."""

    terms: list[bytes]
    items: list[str]
    lengths: np.ndarray
    numbers: np.ndarray


def cut_passages(items: list[tuple[str, str | None]], window: int) -> Passages:
    """Every run of ``window`` words of an item; a shorter item is one passage, one without words
    none."""
    words, n_words = words_of([text for _, text in items])
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    names, lengths, rows, at = [], [], [], 0
    for (name, _), n in zip(items, n_words.tolist()):
        for start in range(at, at + max(1, n - window + 1) if n else at):
            run = codes[start:min(start + window, at + n)]
            names.append(name)
            lengths.append(len(run))
            rows.append(np.pad(run, (0, window - len(run)), constant_values=-1))
        at += n
    return Passages(coded.dictionary.to_pylist(), names, np.array(lengths, np.int64),
                    np.array(rows, np.int64).reshape(-1, window))


def search_segment(terms: pa.Array, first: np.ndarray, positions: np.ndarray, passages: Passages,
                   slack: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every passage with matches in a segment: its number, the positions at which it begins
    and whether each match is exact.

    Each list, shifted back by its term's place, is intersected with the starts that are left, the
    rarest term's first. A start stays if the list has a position within ``slack`` words of it.
    """
    here = pc.index_in(pa.array(passages.terms, pa.binary()), value_set=terms).fill_null(-1).to_numpy()
    used = passages.numbers >= 0
    numbers = np.append(here, -1)[passages.numbers]
    sizes = np.diff(first)
    for passage in np.flatnonzero(((numbers >= 0) | ~used).all(axis=1)):
        run = numbers[passage, :passages.lengths[passage]]
        starts = exact = None
        for offset in np.argsort(sizes[run], kind="stable"):
            shifted = positions[first[run[offset]]:first[run[offset] + 1]].astype(np.int64) - offset
            if starts is None:
                starts, exact = shifted, np.ones(len(shifted), bool)
                continue
            after = np.searchsorted(shifted, starts)
            off = np.minimum(np.abs(shifted[np.minimum(after, len(shifted) - 1)] - starts),
                             np.abs(shifted[np.maximum(after - 1, 0)] - starts))
            near = off <= slack
            starts, exact = starts[near], exact[near] & (off[near] == 0)
            if not len(starts):
                break
        if len(starts):
            yield int(passage), starts, exact


def search_index(segments: DataFrame, passages: Passages, slack: int = 0) -> DataFrame:
    """A row for each indexed document: its segment and place there, id, number of words, and its
    matches with the passages (in words, end exclusive; overlapping matches of an item joined)."""
    if passages.numbers.shape[1] + slack > GAP:
        raise ValueError(f"passages and slack may span {GAP} words at most")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        for batch in batches:
            for i in range(len(batch)):
                first, positions, first_word, n_words = (
                    np.frombuffer(batch.column(name)[i].as_py(), "<i4")
                    for name in ("first_posting", "positions", "first_word", "n_words"))
                found: dict[int, dict[tuple[str, bool], list[tuple[int, int]]]] = {}
                for passage, starts, exact in search_segment(
                        batch.column("terms")[i].values, first, positions, passages, slack):
                    doc = np.searchsorted(first_word, starts + slack, "right") - 1
                    begin = starts - first_word[doc]
                    end = np.minimum(begin + passages.lengths[passage], n_words[doc])
                    for d, b, e, x in zip(doc.tolist(), begin.tolist(), end.tolist(), exact.tolist()):
                        found.setdefault(d, {}).setdefault((passages.items[passage], x), []).append((max(b, 0), e))
                matches = [[{"item_id": item, "start": b, "end": e, "exact": x}
                            for (item, x), spans in found.get(d, {}).items() for b, e in joined(spans)]
                           for d in range(len(n_words))]
                segment = pa.array([batch.column("segment")[i].as_py()] * len(n_words), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [segment, batch.column("ids")[i].values, pa.array(range(len(n_words)), pa.int32()),
                     pa.array(n_words, pa.int64()), pa.array(matches, match_type)],
                    names=["segment", "id", "place", "n_words", "matches"])

    fields = StructType.fromDDL(MATCH_FIELDS)
    match_type = to_arrow_type(fields["matches"].dataType)
    return segments.mapInArrow(run, StructType([
        segments.schema["segment"], StructField("id", segments.schema["ids"].dataType.elementType), *fields]))


def count_blocks(benchmark: DataFrame, text_column: str, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the benchmark's text makes."""
    size = benchmark.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return 1 + size // block_bytes


def benchmark_block(benchmark: DataFrame, id_column: str, text_column: str, block: int,
                    blocks: int) -> list[tuple[str, str | None]]:
    """The (id, text) of one block of items, dealt by a hash."""
    items = benchmark.select(F.col(id_column).cast("string"), text_column)
    chosen = F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)) == block
    return [tuple(row) for row in items.where(chosen).collect()]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = 0,
                  id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: its id, ``n_words`` and ``matches`` with the benchmark.

    The index is written once and searched for the benchmark in blocks of bounded size. One block is
    the usual case and takes no shuffle. For more, each block's matches are written before the next
    is read, and each document's matches are put together.

    Null and empty texts have no words and no matches, and an empty benchmark matches nothing.
    Repeated documents keep a row each. Items with equal ids count as one item; a null item id is
    reported as null.
    """
    segments, _ = saved(index_documents(docs, id_column, text_column), "positional-index")
    blocks = count_blocks(benchmark, item_text_column, block_bytes)
    result = None
    for block in range(blocks):
        items = benchmark_block(benchmark, item_column, item_text_column, block, blocks)
        found = search_index(segments, cut_passages(items, window), slack)
        if blocks > 1:
            found, _ = saved(found, "block-matches")
        result = result.union(found) if result else found
    if blocks > 1:
        result = result.groupBy("segment", "place").agg(
            F.first("id").alias("id"), F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("matches")).alias("matches"))
    return result.select(F.col("id").alias(id_column), "n_words", "matches")


def matched_words(matches: Column) -> Column:
    """How many of a document's words lie in exact matches."""
    spans = F.array_sort(F.transform(F.filter(matches, lambda m: m["exact"]),
                                     lambda m: F.struct(m["start"], m["end"])))
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(spans, begin, lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["upto"]))).alias("n"),
        F.greatest(done["upto"], span["end"]).alias("upto")), lambda done: done["n"].cast("long"))


def matched_items(matches: Column) -> Column:
    """The ids of the items with exact matches, sorted as text."""
    return F.array_sort(F.array_distinct(F.transform(F.filter(matches, lambda m: m["exact"]), lambda m: m["item_id"])))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated if matches cover a twentieth of its words or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents that are not contaminated, with the columns they came with. Rows with equal
    ids stay or go together, and rows without an id stay."""
    found = find_passages(docs, benchmark, id_column=id_column, text_column=text_column)
    n_hit = matched_words(F.col("matches"))
    return without_ids(docs, found.where(is_contaminated(n_hit, F.col("n_words"))), id_column)
