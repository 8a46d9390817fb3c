"""Cut a corpus into shards of nearly equal size that each hold similar documents.

The shards are the leaves of a k-d tree over the documents' metadata. Every node is split at the
weighted median of the dimension in which it is widest, all nodes of a level at once, until the
leaves have the target size. Medians are found by radix selection: sum the sizes by the leading
digit of the sort key, pick the digit in which the median lies, and go on with the rows that have
it. Each step is one aggregation over slim rows; only a row for each node comes to the driver.

The sort key is the dimension, then the text's checksum, then a row's own hash. So equal texts
stay together while they are light, and one heavy value, source or group of copies is cut through.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridepulse.llm.tables import saved
from ridepulse.sources import fs

DIGIT = 1 << 16
FIXED_BYTES = 8  # a row's size beside its text
LIGHT = 0.002  # of a shard: what may fall on either side of a cut as a whole
ROWS_AT_ONCE = 100_000  # numbered in one group


def category(column: str) -> Column:
    """A text column as a dimension: equal values share a place."""
    return F.pmod(F.hash(F.coalesce(F.col(column).cast("string"), F.lit(""))), F.lit(DIGIT)).cast("int")


def magnitude(size: Column) -> Column:
    """A count as a dimension, on a logarithmic scale."""
    return F.least(F.lit(DIGIT - 1), F.floor(F.log2(size + 1) * (DIGIT / 48))).cast("int")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    dimensions: Mapping[str, Column] | None = None, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, ``size``, ``text_crc32``, ``shard``, ``slot``) for each document.

    Give the number of shards, or a target size from which it follows. ``size`` is the text's
    UTF-8 bytes plus 8 and ``slot`` numbers a shard's rows from 0 without gaps. A null text counts
    as an empty one. Repeated rows stay and each has a slot of its own. By default the dimensions
    are the source and language, where there are such columns, and the size.
    """
    spark = docs.sparkSession
    size = (F.coalesce(F.octet_length(text_column), F.lit(0)) + FIXED_BYTES).cast("long")
    if dimensions is None:
        present = {name.lower() for name in docs.columns}
        dimensions = {name: category(name) for name in ("source", "lang") if name in present} | {"size": magnitude(size)}
    places = [f"d{i}" for i in range(len(dimensions))]
    checksum = F.crc32(F.coalesce(F.col(text_column), F.lit("")).cast("binary"))
    rows, path = saved(
        docs.select(F.col(id_column).alias("id"), size.alias("size"), checksum.alias("checksum"),
                    F.monotonically_increasing_id().alias("row"),
                    *[place.alias(name) for place, name in zip(dimensions.values(), places)]), "documents")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    if shards is None:
        shards = max(1, round(total / target_bytes))
    ties = [F.pmod(F.shiftright(key, bits), F.lit(DIGIT)) for key in (F.col("checksum"), F.xxhash64("row"))
            for bits in (16, 0)]
    level = rows.withColumns({"first": F.lit(0), "leaves": F.lit(shards)})
    widest = shards
    while widest > 1:
        split, new = saved(_split(level, places, ties, total / shards), "shards")
        if path:
            fs.delete_own(spark, path)
        level, path, widest = split, new, (widest + 1) // 2
    return _numbered(level, count, shards).select(
        F.col("id").alias(id_column), "size", F.col("checksum").alias("text_crc32"),
        F.col("first").alias("shard"), "slot")


def _split(level: DataFrame, places: list[str], ties: list[Column], leaf: float) -> DataFrame:
    """The rows with every node of more than one leaf cut in two."""
    extents = level.where("leaves > 1").groupBy("first", "leaves").agg(
        F.sum("size").alias("size"), F.array(*[F.max(p) - F.min(p) for p in places]).alias("widths")).collect()
    cuts = {row["first"]: _Cut(row.widths.index(max(row.widths)), row.size * (row.leaves // 2) / row.leaves)
            for row in extents}
    key = [F.element_at(F.array(*places), F.col("axis") + 1), *ties]
    for depth, digit in enumerate(key):
        if not (searched := [(first, cut.axis, cut.digits) for first, cut in cuts.items() if cut.past is None]):
            break
        nodes = level.sparkSession.createDataFrame(searched, "first int, axis int, chosen array<int>")
        rows = level.join(F.broadcast(nodes), "first")
        if depth:
            rows = rows.where(F.array(*[k.cast("int") for k in key[:depth]]) == F.col("chosen"))
        sums = rows.groupBy("first", digit.cast("int").alias("digit")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("first").orderBy("digit"))
        goals = F.broadcast(level.sparkSession.createDataFrame(
            [(first, float(cuts[first].goal)) for first, _, _ in searched], "first int, goal double"))
        last = F.max("digit").over(Window.partitionBy("first"))
        found = sums.withColumns({"upto": upto, "last": last}).join(goals, "first") \
            .where("upto - size <= goal and (goal < upto or digit = last)").collect()
        for row in found:
            cuts[row["first"]].narrow(row["digit"], row["upto"] - row["size"], row["size"],
                                      row["size"] <= LIGHT * leaf or depth == len(key) - 1)
    table = level.sparkSession.createDataFrame(
        [(first, cut.axis, cut.bound(len(key))) for first, cut in cuts.items()],
        "first int, axis int, bound array<int>")
    below = F.array(*[k.cast("int") for k in key]) < F.col("bound")
    half = F.floor(F.col("leaves") / 2).cast("int")
    return level.join(F.broadcast(table), "first", "left").select(
        *[name for name in level.columns if name not in ("first", "leaves")],
        F.when(F.col("bound").isNull() | below, F.col("first")).otherwise(F.col("first") + half).alias("first"),
        F.when(F.col("bound").isNull(), F.col("leaves")).when(below, half).otherwise(F.col("leaves") - half)
        .alias("leaves"))


@dataclass
class _Cut:
    """Where a node is cut: the digits of the key found so far, the bytes still to go to the left
    of what has these digits, and at last whether that goes to the left as well."""

    axis: int
    goal: float
    digits: list[int] = field(default_factory=list)
    past: bool | None = None

    def narrow(self, digit: int, before: int, size: int, final: bool) -> None:
        self.digits.append(digit)
        self.goal -= before
        if final:
            self.past = 2 * self.goal > size

    def bound(self, length: int) -> list[int]:
        """The key below which rows go to the left."""
        return self.digits + [DIGIT if self.past else -1] * (length + 1 - len(self.digits))


def _numbered(rows: DataFrame, count: int, shards: int) -> DataFrame:
    """Rows with ``slot``. A shard is numbered in parts of bounded size, each after those before."""
    parts = 1 + count // (shards * ROWS_AT_ONCE)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("first").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("first", "part").agg(F.count("*").alias("n")).select(
        "first", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("first", "part").orderBy("row"))
    return dealt.withColumn("own", own).join(offsets, ["first", "part"]).withColumn(
        "slot", F.col("offset") + F.col("own") - 1)
