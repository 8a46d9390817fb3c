"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints that differ in at most ``k`` bits differ in at most ``k`` of their eight bytes, so
they share ``8 - k`` bytes or more at equal positions. The index is inverted on those positional
bytes. A list for each single byte would hold a 256th of all documents, and tallying it would
form pairs without number; so a list is kept for each set of ``8 - k`` positions with their bytes.
Two fingerprints on a common list have reached the guaranteed minimum of matches, whatever the
rest, and the tally of a pair needs no second look. Only the ``k`` bytes left over are verified.

Equal fingerprints are one entry, so a list has at most 256 ** k entries, however many copies
the documents hold. Verification looks up the few values within ``k`` bits of each entry instead
of comparing all pairs, and passes on a spanning tree of the links that it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.batches import add_columns
from ridepulse.llm.tables import saved, without_ids
from ridepulse.operators.components import connected_components

HASH_SEED = 42
HASHES_AT_ONCE = 65_536
BYTES = 8
MOST_BITS = 2


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased and words are separated by ASCII white space. A bit is set if more than
    half of the shingles' hashes have it. A text shorter than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        until = min(n, at + HASHES_AT_ONCE)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                              for i in range(at, until)), ">u8", until - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text_column: str = "text") -> DataFrame:
    """Each document with ``fingerprint`` (long); null and empty texts have 0."""
    return add_columns(docs, "fingerprint long",
                       lambda: lambda text: (fingerprint(text, shingle_words),), text_column)


def fingerprint_hex(column: str = "fingerprint") -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def positional_lists(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """The index: for each set of ``8 - max_bits`` byte positions and their bytes (``shared``),
    the fingerprints that have them. Lists of one entry link nothing and are left out."""
    every = range(BYTES)
    masks = [sum(0xFF << (8 * i) for i in every if i not in free) for free in combinations(every, max_bits)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    postings = fingerprints.select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(place).cast("byte").alias("positions"),
                 F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("shared"))
        for place, mask in enumerate(signed)])))
    lists = postings.groupBy("positions", "shared").agg(F.collect_list("fingerprint").alias("fingerprints"))
    return lists.where(F.size("fingerprints") > 1)


def verified_links(lists: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints of a common list that differ in at most ``max_bits``
    bits: a spanning tree of each group that such links connect."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for entries in batch.column("fingerprints").to_pylist()
                     for link in tree_of_close(entries, max_bits)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return lists.select("fingerprints").mapInArrow(run, "a long, b long")


def tree_of_close(entries: list[int], max_bits: int) -> list[tuple[int, int]]:
    """A spanning tree of each group of entries that steps of at most ``max_bits`` bits connect.
    All entries agree outside of the bits in which any of them differ."""
    if len(entries) == 2:
        return [(entries[0], entries[1])] if _distance(*entries) <= max_bits else []
    differing = 0
    for entry in entries:
        differing |= entry ^ entries[0]
    bits = [_signed(1 << i) for i in range(64) if differing >> i & 1]
    steps = [_xor(chosen) for n in range(1, max_bits + 1) for chosen in combinations(bits, n)]
    left, links = set(entries), []
    while left:
        reached = [left.pop()]
        while reached:
            here = reached.pop()
            near = left.intersection([here ^ step for step in steps]) if len(steps) < len(left) else \
                {other for other in left if _distance(here, other) <= max_bits}
            left -= near
            reached += near
            links += [(here, other) for other in near]
    return links


def _distance(a: int, b: int) -> int:
    """In how many of their 64 bits two signed values differ; ``bit_count`` alone ignores the sign."""
    return ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count()


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _xor(masks: tuple[int, ...]) -> int:
    out = 0
    for mask in masks:
        out ^= mask
    return out


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text_column: str = "text",
                    id_column: str = "doc_id") -> DataFrame:
    """One row for each document: its id, ``fingerprint`` and ``component_id``, the smallest id
    that links of at most ``max_bits`` differing bits reach.

    Documents without words share fingerprint 0 and are linked like any others. Repeated rows
    stay. A null id never becomes a component's id unless no member has another.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}: lists hold up to 256 ** max_bits entries")
    marked, _ = saved(with_fingerprints(docs.select(id_column, text_column), shingle_words, text_column)
                      .select(id_column, "fingerprint"), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min(id_column).alias("smallest"))
    links = verified_links(positional_lists(smallest.select("fingerprint"), max_bits), max_bits)
    members = connected_components(links)
    joined = smallest.join(members, smallest["fingerprint"] == members["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    ids = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = joined.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text_column: str = "text",
                         id_column: str = "doc_id") -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with the
    columns it came with. Rows with equal ids are one document and stay or go together; rows
    without an id stay."""
    groups = near_duplicates(docs, shingle_words, max_bits, text_column, id_column)
    return without_ids(docs, groups.where(F.col(id_column) != F.col("component_id")), id_column)
