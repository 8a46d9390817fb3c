"""Compress vectors to a few bytes: each quarter of a vector becomes the number of its nearest
codebook entry.

The codebooks are learned by Lloyd's algorithm over all vectors in whole numbers, so results do
not depend on the order of rows. Each row keeps the entry of every part with its exact distance.
In the next round only entries that moved can have come nearer, so a part whose own entry stayed
compares just those with the distance it has; the other parts search the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.batches import forget_others
from ridepulse.llm.tables import saved
from ridepulse.sources import fs

PARTS = 4
ENTRIES = 256
SCALE = 1024
LARGEST = 1 << 17  # of a component; squared distances of larger ones may not fit a long
ROWS_AT_ONCE = 4096
EXACT = 1 << 53  # whole numbers up to here are exact in doubles

_NAMES = ["vec_id", "label", "vector", "entries", "distances", "error", "entry", "n", "sums"]
_STATE = "vec_id {id}, label {label}, vector binary, entries binary, distances binary, error long, " \
         "entry int, n long, sums array<long>"


def whole_vectors(vectors: DataFrame, vector_column: str = "embedding", id_column: str = "vec_id",
                  label_column: str = "label") -> DataFrame:
    """(vec_id, label, vector): components times 1024, rounded down. Vectors that are null or hold
    a null, a NaN, an infinity or a component of 2 ** 17 or more are left out, like empty ones."""
    x = F.col(vector_column)
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST, F.lit(False)))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & sound).select(
        F.col(id_column).alias("vec_id"), F.col(label_column).alias("label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int")).alias("vector"))


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole vectors (a row each) to whole codebook entries (a column each)."""
    largest = max(np.abs(x).max(initial=0), np.abs(book).max(initial=0))
    if 4 * x.shape[1] * int(largest) ** 2 < EXACT:
        a, b = x.astype(float), book.astype(float)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((x - entry) ** 2).sum(1) for entry in book], axis=1)


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, entries: np.ndarray,
             distances: np.ndarray) -> None:
    """Bring the nearest entries and their distances up to date, in place, after the entries marked
    in ``moved`` have moved. Among equally near entries the lowest number wins."""
    lost = moved[entries]
    if lost.any():
        found = squared_distances(x[lost], book)
        entries[lost] = found.argmin(1)
        distances[lost] = found.min(1)
    held, candidates = np.flatnonzero(~lost), np.flatnonzero(moved)
    if len(held) and len(candidates):
        found = squared_distances(x[held], book[candidates])
        best, nearest = candidates[found.argmin(1)], found.min(1)
        nearer = (nearest < distances[held]) | ((nearest == distances[held]) & (best < entries[held]))
        entries[held[nearer]], distances[held[nearer]] = best[nearer], nearest[nearer]


def _round(state: DataFrame, books: np.ndarray, moved: np.ndarray, schema: str) -> DataFrame:
    """The state after one assignment. Each task adds rows with the counts and sums of its entries."""
    k, size = books.shape[1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        counts, sums = np.zeros((PARTS, k), np.int64), np.zeros((PARTS, k, size), np.int64)
        kinds = None
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches
                      for at in range(0, len(whole), ROWS_AT_ONCE)):
            ids, labels, vectors, entries, distances = batch.columns
            kinds, n = [ids.type, labels.type], len(batch)
            x = np.frombuffer(b"".join(vectors.to_pylist()), np.int32).reshape(n, PARTS, size).astype(np.int64)
            near = np.frombuffer(b"".join(entries.to_pylist()), np.uint8).reshape(n, PARTS).astype(np.int64)
            far = np.frombuffer(b"".join(distances.to_pylist()), np.int64).reshape(n, PARTS).copy()
            for part in range(PARTS):
                reassign(x[:, part], books[part], moved[part], near[:, part], far[:, part])
                counts[part] += np.bincount(near[:, part], minlength=k)
                for i in range(size):  # sums of whole numbers below 2 ** 53 are exact in doubles
                    sums[part, :, i] += np.bincount(near[:, part], x[:, part, i], k).astype(np.int64)
            yield _state_batch(ids, labels, vectors, near.astype(np.uint8), far)
        if kinds:
            yield _sum_batch(kinds, counts.reshape(-1), sums.reshape(-1, size))

    return state.select("vec_id", "label", "vector", "entries", "distances").mapInArrow(run, schema)


def _state_batch(ids, labels, vectors, near: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
    n = len(ids)
    return pa.RecordBatch.from_arrays(
        [ids, labels, vectors, pa.array([row.tobytes() for row in near], pa.binary()),
         pa.array([row.tobytes() for row in far], pa.binary()), pa.array(far.sum(1)),
         pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int64()))], _NAMES)


def _sum_batch(kinds: list[pa.DataType], counts: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(counts)
    n = len(used)
    return pa.RecordBatch.from_arrays(
        [*(pa.nulls(n, kind) for kind in kinds), *(pa.nulls(n, pa.binary()) for _ in range(3)), pa.nulls(n, pa.int64()),
         pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], _NAMES)


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay. Sums come
    from every task and are added up in Spark; a row for each entry and component reaches the driver."""
    out = books.reshape(-1, books.shape[2]).copy()
    totals = state.where("entry is not null").select("entry", "n", F.posexplode("sums").alias("at", "x")).groupBy(
        "entry", "at").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
    for row in totals.collect():
        out[row.entry, row["at"]] = row.x // row.n
    return out.reshape(books.shape)


def _first_books(vectors: DataFrame) -> np.ndarray:
    """The parts of the vectors with the smallest ids: fewer entries if there are fewer vectors."""
    first = [row.vector for row in vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()]
    return np.array(first, np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)


def compress(vectors: DataFrame, rounds: int = 4, vector_column: str = "embedding", id_column: str = "vec_id",
             label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, entries, error) for each sound vector, and the codebooks (part, entry, component).

    ``entries`` is one byte for each part: the number of its nearest entry. ``error`` is the squared
    distance of the vector to its entries. The length of the vector with the smallest id counts, and
    must divide into four parts; vectors of other lengths are left out. Repeated rows stay. A table
    without sound vectors gives no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, vector_column, id_column, label_column)
    first = whole.orderBy(F.asc_nulls_last("vec_id"), "vector").select(F.size("vector").alias("n")).first()
    if first is None:
        return whole.select("vec_id", "label", F.lit(b"").alias("entries"), F.lit(0).cast("long").alias("error")), \
            np.zeros((PARTS, 0, 0), np.int64)
    if first.n % PARTS:
        raise ValueError(f"vectors of {first.n} components do not divide into {PARTS} parts")
    whole = whole.where(F.size("vector") == first.n)
    books = _first_books(whole)
    moved = np.ones(books.shape[:2], bool)
    kinds = dict(whole.dtypes)
    schema = _STATE.format(id=kinds["vec_id"], label=kinds["label"])
    state, old = _packed(whole), None
    for turn in range(rounds + 1):
        state, path = saved(_round(state.where("vector is not null"), books, moved, schema), "vector-codes")
        if old:
            fs.delete_own(spark, old)
        old = path
        if turn < rounds:
            before, books = books, _moved_books(state, books)
            moved = (books != before).any(axis=2)
    return state.where("vector is not null").select("vec_id", "label", "entries", "error"), books


def _packed(whole: DataFrame) -> DataFrame:
    """The state before the first round, in which every entry counts as moved."""
    kinds = dict(whole.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, vectors = batch.columns
            n = len(batch)
            rows = [np.array(row, np.int32).tobytes() for row in vectors.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [ids, labels, pa.array(rows, pa.binary()), pa.array([bytes(PARTS)] * n, pa.binary()),
                 pa.array([bytes(8 * PARTS)] * n, pa.binary())], _NAMES[:5])

    return whole.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector binary, "
                                 "entries binary, distances binary")


def codebooks_text(books: np.ndarray) -> str:
    """All components by part, entry and place, separated by commas."""
    return ",".join(map(str, books.reshape(-1).tolist()))


def codebooks_digest(books: np.ndarray) -> str:
    return hashlib.sha256(codebooks_text(books).encode()).hexdigest()
