"""Find personal data in texts: known forms by pattern, other identifiers by what stands before them.

Addresses and numbers of known forms are the seeds. The words before a seed are a lexical pattern,
and a pattern that mostly precedes personal data ("passport no", "reach me at") tells that other
identifiers after it are personal as well. Patterns and instances form a graph. In each round a
pattern is scored by the share of its instances that are known, and an instance that good patterns
precede becomes known, which lets further patterns be scored. This goes on until a round makes no
instance known. Patterns that end with a high score mark the identifiers that no known form covers.

All of it is DataFrame functions: texts are scanned once, and the graph is grouped counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.tables import saved

# Known forms. Each pattern finds the same matches as its plain form, read from the left without
# overlaps, but never reads a run of characters twice: it starts only where a run does.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "id")
KNOWN_KINDS = KINDS[:4]

# Other identifiers: six characters or more with at least four digits.
IDENTIFIER = r"(?<![A-Za-z0-9-])(?=(?:[A-Za-z-]*+[0-9]){4})[A-Za-z0-9-]{6,}+"
CONTEXT_CHARS = 48
BLOCK = 128
CONTEXT_WORDS = r"(?:(\p{L}+)[^\p{L}]+)?(\p{L}+)[ :#=.\"'(]*$"

MIN_INSTANCES = 5  # known instances that a pattern needs
MIN_SCORE = 0.8


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(values: Column) -> Column:
    """For each number of an array, the sum of all numbers before it.

    An array that grows by one element is copied each time, so totals are formed in blocks, from
    the total at which each block begins.
    """
    def totals(numbers: Column, first: Column) -> Column:
        return F.aggregate(numbers, F.array(first), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def by_blocks(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, n: total + n))
        return F.flatten(F.zip_with(blocks, F.slice(totals(sums, F.lit(0)), 1, F.size(blocks)), lambda block, first:
                                    F.slice(totals(block, first), 1, F.size(block))))

    def cut(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.slice(numbers, start, BLOCK))

    return bound(values, lambda numbers: F.when(F.size(numbers) > 0, bound(cut(numbers), by_blocks)).otherwise(
        F.array().cast("array<int>")))


def located(text: Column, pattern: str) -> Column:
    """The matches of a pattern with their places in code points and the text before each:
    array of (start, end, value, before).

    ``before`` reaches back over earlier matches, each of which is a single 0 there: the letters of
    an identifier are no words. So it takes the ends of at most ``CONTEXT_CHARS`` gaps."""
    nothing = F.from_json(F.lit("[]"), F.lit("array<struct<start: int, end: int, value: string, before: string>>"))

    def spans(gaps: Column, values: Column) -> Column:
        lengths = F.zip_with(gaps, values, lambda gap, value: F.char_length(gap) + F.char_length(value))
        tails = F.transform(gaps, lambda gap: F.right(gap, F.lit(CONTEXT_CHARS)))
        found = F.arrays_zip(gaps.alias("gap"), values.alias("value"), running_totals(lengths).alias("at"))

        def span(tails: Column, match: Column, i: Column) -> Column:
            start = match["at"] + F.char_length(match["gap"])
            first = F.greatest(i + 2 - CONTEXT_CHARS, F.lit(1))
            before = F.right(F.array_join(F.slice(tails, first, i + 2 - first), "0"), F.lit(CONTEXT_CHARS))
            return F.struct(start.alias("start"), (start + F.char_length(match["value"])).alias("end"),
                            match["value"].alias("value"), before.alias("before"))

        return bound(tails, lambda ends: F.transform(found, lambda match, i: span(ends, match, i)))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), bound(matches, lambda values: bound(
        F.slice(F.split(text, pattern, -1), 1, F.size(values)), lambda gaps: spans(gaps, values)))).otherwise(nothing)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether a number's check digit is right: from the right, every second digit counts double,
    less 9 if that is over 9, and the sum ends in 0."""
    digits = F.filter(F.split(F.reverse(digits_of(value)), ""), lambda d: d != "")
    parts = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part) % 10 == 0


def is_address(value: Column) -> Column:
    """Whether all parts of a dotted number are at most 255."""
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")


def known_forms(text: Column) -> Column:
    """All valid matches of the known forms: array of (kind, start, end, value, before)."""
    def of_kind(kind: str, pattern: str, valid=None) -> Column:
        spans = located(text, pattern)
        return F.transform(F.filter(spans, lambda s: valid(s["value"])) if valid else spans,
                           lambda s: F.struct(F.lit(kind).alias("kind"), *[s[name].alias(name) for name in
                                                                          ("start", "end", "value", "before")]))

    return F.concat(
        F.when(F.contains(text, F.lit("@")), of_kind("email", EMAIL)).otherwise(F.array()),
        of_kind("ip", ADDRESS, is_address),
        of_kind("card", CARD, passes_luhn),
        F.when(F.contains(text, F.lit("+")), of_kind(
            "phone", PHONE, lambda value: F.length(digits_of(value)).between(10, 15))).otherwise(F.array()),
    )


def lexical_patterns(before: Column) -> Column:
    """The last two words and the last word before a place, in lower case, as far as there are any."""
    first, last = (F.lower(F.regexp_extract(before, CONTEXT_WORDS, i)) for i in (1, 2))
    return F.when(first != "", F.array(F.concat_ws(" ", first, last), last)).when(
        last != "", F.array(last)).otherwise(F.array())


def good_patterns(mentions: DataFrame) -> DataFrame:
    """The patterns (``pattern``) that personal data follows, from mentions (pattern, value, known).

    Repeated mentions of a value after a pattern count once. Each round but the last makes values
    known and none unknown, so the rounds end.
    """
    edges, _ = saved(mentions.groupBy("pattern", "value").agg(F.max("known").alias("known")), "edges")
    while True:
        is_known = F.sum(F.col("known").cast("int"))
        good, _ = saved(edges.groupBy("pattern").agg(is_known.alias("n_known"), F.count("*").alias("n")).where(
            (F.col("n_known") >= MIN_INSTANCES) & (F.col("n_known") >= MIN_SCORE * F.col("n"))).select("pattern"), "patterns")
        new, _ = saved(edges.join(good, "pattern").where("not known").select("value").distinct(), "discovered")
        if new.isEmpty():
            return good
        edges, _ = saved(edges.join(new.withColumn("new", F.lit(True)), "value", "left").select(
            "pattern", "value", (F.col("known") | F.col("new").isNotNull()).alias("known")), "edges")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: its id and ``personal_data``, an array of (kind, start, end) by
    start, then kind.

    Kinds ``email``, ``ip``, ``card`` and ``phone`` are the known forms and are always reported.
    ``id`` marks identifiers found by their context where no known form overlaps them. Null and
    empty texts have an empty array, and repeated rows keep a row each.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    scanned, _ = saved(docs.select(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
        known_forms(text).alias("known"), located(text, IDENTIFIER).alias("others")), "personal-data")

    def mentions(column: str, known: bool) -> DataFrame:
        return scanned.select("row", F.inline(column)).select(
            "row", "start", "end", "value", F.lit(known).alias("known"),
            F.explode(lexical_patterns(F.col("before"))).alias("pattern"))

    others = mentions("others", False)
    patterns = good_patterns(mentions("known", True).unionByName(others).select("pattern", "value", "known"))
    found = others.join(patterns, "pattern").select("row", "start", "end").distinct().groupBy("row").agg(
        F.collect_list(F.struct("start", "end")).alias("ids"))
    rank = {kind: i for i, kind in enumerate(KINDS)}
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    free = F.filter("ids", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    every = F.array_sort(F.concat(
        F.transform("known", lambda s: F.struct(s["start"].alias("start"), ranks[s["kind"]].alias("rank"), s["end"].alias("end"))),
        F.coalesce(F.transform(free, lambda s: F.struct(s["start"].alias("start"), F.lit(rank["id"]).alias("rank"),
                                                        s["end"].alias("end"))), F.array())))
    names = F.array(*map(F.lit, KINDS))
    return scanned.join(found, "row", "left").select(
        F.col("id").alias(id_column),
        F.transform(every, lambda s: F.struct(F.element_at(names, s["rank"] + 1).alias("kind"), s["start"].alias("start"),
                                              s["end"].alias("end"))).alias("personal_data"))
