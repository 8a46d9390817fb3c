"""Near-duplicate documents by the words they share, found through MinHash signatures.

A signature holds 40 values of 16 bits. Each value agrees between two documents with the
probability of their similarity, so signatures of similar documents differ in few values. They are
cut into 8 chunks. If two signatures differ in at most 15 values, some chunk has at most one error
(the pigeonhole principle), so every chunk is indexed five times, each time with another value left
out: all such pairs meet in a bucket of the index. At a similarity of 0.8, a pair without a common
bucket is one in forty thousand. Whoever meets is compared by the full sets of shingles.

Buckets may be large, so their members are never paired with each other. In each bucket all are
compared with one member, the hub: the one that meets the most others over all buckets, which in a
family of copies is the text they come from. Members that this leaves outside of the hub's group are
compared with all others, some hundred with some hundred at a time, by counting shared shingles in a
matrix. Only what joins groups comes out of that, so large families make few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.batches import add_columns, forget_others
from ridepulse.llm.tables import BROADCAST_ROWS, saved
from ridepulse.operators.components import connected_components

CHUNKS, CHUNK_VALUES = 8, 5
LEAST_PERCENT = 80  # a signature of this length misses links of less similar documents
WORDS_AT_ONCE = 16_384
SETS_KEPT = 64
MEMBERS_AT_ONCE, SHINGLES_AT_ONCE = 256, 1 << 20  # of each of the two sides that are compared in a matrix
COLUMNS_AT_ONCE = 8192

_RANDOM = np.random.default_rng(20)
_FACTORS, _SHIFTS = _RANDOM.integers(0, 1 << 63, (2, CHUNKS * CHUNK_VALUES), np.uint64) * np.uint64(2) + np.uint64(1)
_ROLL, _MIX = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None, shingle_words: int) -> np.ndarray:
    """The distinct hashes of a text's word shingles, sorted.

    A-Z are lower-cased and words are separated by ASCII white space. A text shorter than a shingle
    is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        rolled = (rolled * _ROLL) ^ (rolled >> np.uint64(29))
        rolled += hashes[at:at + len(rolled)]
    return np.unique(rolled * _MIX)


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the smallest hash under each of the signature's hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), WORDS_AT_ONCE):
        values = hashes[at:at + WORDS_AT_ONCE, None] * _FACTORS + _SHIFTS
        least = np.minimum(least, (values ^ values >> np.uint64(32)).min(axis=0))
    return (least * _MIX >> np.uint64(48)).astype(np.uint16)


def with_signatures(docs: DataFrame, shingle_words: int, text_column: str = "text") -> DataFrame:
    """Each document with ``n_shingles``, ``set_key`` (128 bits that stand for its set of shingles)
    and ``signature``; texts without words have no key and no signature."""
    def start():
        def mark(text: str | None) -> tuple:
            hashes = shingles(text, shingle_words)
            if not len(hashes):
                return 0, None, None
            return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), signature(hashes).tobytes()
        return mark

    return add_columns(docs, "n_shingles long, set_key binary, signature binary", start, text_column)


def index_entries(sets: DataFrame) -> DataFrame:
    """(bucket, node, size): the buckets of each signature, for every chunk and each left-out value."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        for batch in batches:
            if not len(batch):
                continue
            nodes, sizes, signatures = batch.columns
            values = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK_VALUES)
            buckets = []
            for chunk in range(CHUNKS):
                for left_out in range(CHUNK_VALUES):
                    rest = np.ascontiguousarray(np.delete(values[:, chunk], left_out, axis=1)).view(np.uint64)[:, 0]
                    place = np.uint64(chunk * CHUNK_VALUES + left_out + 1)
                    mixed = (rest ^ rest >> np.uint64(31)) * _MIX + place * _ROLL
                    buckets.append(((mixed ^ mixed >> np.uint64(33)) * _ROLL).view(np.int64))
            repeated = pa.array(np.tile(np.arange(len(batch)), len(buckets)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(buckets)), nodes.take(repeated), sizes.take(repeated)],
                ["bucket", "node", "size"])

    node = dict(sets.dtypes)["node"]
    return sets.select("node", "n_shingles", "signature").mapInArrow(run, f"bucket long, node {node}, size long")


def may_link(a: str, b: str, percent: int) -> str:
    """Condition that sets of these sizes can be similar enough at all."""
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _texts_of(nodes: DataFrame, docs: DataFrame, text_column: str, id_column: str) -> DataFrame:
    """(node, text) for the ids in ``nodes``."""
    wanted, _ = saved(nodes.distinct(), "compared")
    listed = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
    return docs.select(F.col(id_column).alias("node"), F.col(text_column).alias("text")).join(listed, "node", "left_semi")


def compared(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int, text_column: str,
             id_column: str) -> DataFrame:
    """The pairs (a, b) of ids with ``linked``, whether their texts share at least ``percent`` of all
    their shingles, and the ``size`` of b's set."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    texts, _ = saved(_texts_of(nodes, docs, text_column, id_column), "compared-texts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        known: dict[str, np.ndarray] = {}  # texts that many others are compared with come again and again

        def of(text: str) -> np.ndarray:
            if (found := known.get(text)) is None:
                if len(known) >= SETS_KEPT:
                    for old in list(islice(known, SETS_KEPT // 2)):
                        del known[old]
                found = known[text] = shingles(text, shingle_words)
            return found

        for whole in batches:
            for at in range(0, len(whole), SETS_KEPT):
                batch, rows = whole.slice(at, SETS_KEPT), []
                for one, other in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                    first, second = of(one), of(other)
                    common = len(np.intersect1d(first, second, assume_unique=True))
                    rows.append((100 * common >= percent * (len(first) + len(second) - common), len(second)))
                linked, size = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(linked), pa.array(size, pa.int64())],
                    ["a", "b", "linked", "size"])

    both = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    node = dict(pairs.dtypes)["a"]
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        run, f"a {node}, b {node}, linked boolean, size long")


def _star_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that compare the members b of each bucket with one of them."""
    shared, _ = saved(entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min(F.struct("node", "size")).alias("x"), F.max(F.struct("node", "size")).alias("y"))
        .where("members > 1"), "buckets")
    crowded, _ = saved(entries.join(shared.where("members > 2").select("bucket", "members"), "bucket"), "crowded-buckets")
    meetings = crowded.groupBy("node").agg(F.sum("members").alias("meetings"))
    hubs = crowded.join(meetings, "node").groupBy("bucket").agg(F.max_by("node", F.struct("meetings", "node")).alias("a"))
    stars = crowded.join(hubs, "bucket").where("a != node").select("a", F.col("node").alias("b"))
    twos = shared.where(f"members = 2 and x.node != y.node and {may_link('x.size', 'y.size', percent)}")
    return twos.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(stars).distinct()


def shared_shingles(ones: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of some sets shares with each of others."""
    sets = [*ones, *others]
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
    shared = holders[column] > 1
    row, column = row[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(ones), len(others)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        some = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        held = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(column[-1]) + 1 - start)), np.float32)
        held[row[some], column[some] - start] = 1
        common += (held[:len(ones)] @ held[len(ones):].T).astype(np.int64)
    return common


def joined_members(ones: pa.Table, others: pa.Table, percent: int) -> pa.Table:
    """Compare each of some members with each of others. Of those that links join, every one but the
    first comes out as b, with the first as a."""
    members = pa.concat_tables([ones, others]).combine_chunks()
    sets = [np.frombuffer(one, np.uint64) for one in members.column("shingles").to_pylist()]
    first, count = np.arange(len(sets)), len(ones)
    if 0 < count < len(sets):
        sizes, common = np.array([len(one) for one in sets]), shared_shingles(sets[:count], sets[count:])
        linked = 100 * common >= percent * (sizes[:count, None] + sizes[count:] - common)
        before = None
        while before is None or (first != before).any():
            before = first.copy()
            first[:count] = np.minimum(first[:count], np.where(linked, first[count:], len(sets)).min(axis=1))
            first[count:] = np.minimum(first[count:], np.where(linked, first[:count, None], len(sets)).min(axis=0))
    moved = np.flatnonzero(first != np.arange(len(sets)))
    return pa.table({"a": members.column("b").take(pa.array(first[moved])), "b": members.column("b").take(pa.array(moved))})


def _links_between(stars: DataFrame, groups: DataFrame, docs: DataFrame, shingle_words: int, percent: int,
                   text_column: str, id_column: str) -> DataFrame:
    """Pairs (a, b) of nodes that belong together, because links between nodes that were compared with
    the same hub join them. Nodes in the hub's group are not compared with each other again."""
    def group_of(node: str) -> DataFrame:
        return groups.select(F.col("node").alias(node), F.col("component").alias(f"group_{node}"))

    def parts(side: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(side) / MEMBERS_AT_ONCE, F.sum(F.when(side, F.col("size")).otherwise(0)) / SHINGLES_AT_ONCE))

    placed = stars.groupBy("a", "b").agg(F.sum("size").alias("size")).join(group_of("a"), "a", "left").join(
        group_of("b"), "b", "left").select("a", "b", "size", F.expr("coalesce(group_a, a) != coalesce(group_b, b)").alias("apart"))
    split = placed.groupBy("a").agg(
        parts(F.col("apart")).alias("outer"), parts(~F.col("apart")).alias("inner"),
        F.count("*").alias("members")).where("outer > 0 and members > 1")
    members, _ = saved(placed.join(split, "a").select("a", "b", "apart", "outer", "inner", F.expr(
        "if(apart, pmod(xxhash64(b), outer), outer + pmod(xxhash64(b), inner))").alias("part")), "split-stars")

    def start():
        return lambda text: (shingles(text, shingle_words).tobytes(),)

    texts = _texts_of(members.select(F.col("b").alias("node")), docs, text_column, id_column)
    sets, _ = saved(add_columns(texts, "shingles binary", start).select(F.col("node").alias("b"), "shingles"), "member-sets")
    members = members.join(sets, "b")
    ones = members.where("apart").select("a", "b", "shingles", F.col("part").alias("x"), F.explode(
        F.expr("sequence(part, outer + inner - 1)")).alias("y"))
    others = members.select(*[F.col(c).alias(c) for c in ("a", "b", "shingles")], F.col("part").alias("y"), F.explode(
        F.expr("sequence(0L, least(part, outer - 1))")).alias("x"))
    node = dict(stars.dtypes)["b"]
    return ones.groupBy("a", "x", "y").cogroup(others.groupBy("a", "x", "y")).applyInArrow(
        lambda some, rest: joined_members(some.select(["b", "shingles"]), rest.select(["b", "shingles"]), percent),
        f"a {node}, b {node}").where("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text_column: str = "text",
                    id_column: str = "doc_id") -> DataFrame:
    """One row for each document: its id, ``n_shingles`` and ``component_id``, the smallest id that
    links of at least ``percent`` common shingles reach.

    Texts without words are linked with nothing. Repeated rows stay, and rows with equal ids are one
    document: a link of one of its texts is a link of all. Texts that only rows without an id have
    are not linked with different ones, and have no ``component_id`` themselves.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"signatures find links of {LEAST_PERCENT} percent or more")
    marked, _ = saved(with_signatures(docs.select(id_column, text_column), shingle_words, text_column)
                      .select(id_column, "n_shingles", "set_key", "signature"), "signatures")
    sets, _ = saved(marked.where("set_key is not null").groupBy("set_key").agg(
        F.min(id_column).alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "shingle-sets")
    entries = index_entries(sets.where("node is not null"))
    hubs, _ = saved(_star_pairs(entries, percent), "star-pairs")
    stars, _ = saved(compared(hubs, docs, shingle_words, percent, text_column, id_column), "stars")
    links = stars.where("linked").select("a", "b")
    groups, _ = saved(connected_components(links), "star-groups")
    more, _ = saved(_links_between(stars, groups, docs, shingle_words, percent, text_column, id_column), "other-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    labels = sets.select("set_key", "node").join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    worded = marked.where("set_key is not null").join(labels, "set_key")
    wordless = marked.where("set_key is null").withColumn("component_id", F.col(id_column))
    return worded.select(id_column, "n_shingles", "component_id").union(
        wordless.select(id_column, "n_shingles", "component_id"))
