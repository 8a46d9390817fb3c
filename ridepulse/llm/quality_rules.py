"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Every rule is evaluated once for each document. The ledger stores what was measured and one bit
for each failed rule, so that choosing documents later needs no text: a policy is a set of rules,
a document passes if none of their bits is set, and what a rule costs follows from counting the
bit patterns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.batches import add_columns, without

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``fails`` maps the ledger's measurements to whether the document breaks the rule."""

    name: str
    fails: Callable[[Callable[[str], Column]], Column]


# A rule keeps its place for good, because the place is its bit in stored ledgers.
RULES = (
    Rule("few_words", lambda m: m("n_words") < 50),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: 10 * m("n_dup_lines") > 4 * m("n_lines")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 15 * m("n_words"))),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("n_letters")),
    Rule("few_letters", lambda m: 2 * m("n_letters") < m("word_chars")),
)

# Policies by version; a published version never changes.
BASE = "base"
WEB_TEXT = "web-text-1"
POLICIES: dict[str, tuple[str, ...]] = {
    BASE: ("few_words", "repeated_words"),
    WEB_TEXT: tuple(rule.name for rule in RULES),
}

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
                "n_letters", "n_capitals")
LEDGER = (*MEASUREMENTS, "failed_rules")


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASUREMENTS``.

    Words are separated by ASCII white space. A line counts if it has a word; it is a duplicate
    if it equals an earlier line. A word is repeated if it lies in a run of three words that the
    text has more than once.
    """
    text = text or ""
    words = text.encode().split()
    seen: dict[tuple[bytes, bytes, bytes], int] = {}
    repeated = bytearray(len(words))
    for i, run in enumerate(zip(words, words[1:], words[2:])):
        first = seen.setdefault(run, i)
        if first != i:
            repeated[first:first + 3] = repeated[i:i + 3] = b"\1\1\1"
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        sum(repeated),
        sum(map(str.isalpha, text)),
        sum(map(str.isupper, text)),
    )


def rule_mask(names: Sequence[str]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << place for place, rule in enumerate(RULES)}
    return sum(bits[name] for name in set(names))


def quality_ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Each document with its measurements (long) and ``failed_rules``, one bit for each rule.

    Null and empty texts measure zero throughout and so fail ``few_words`` alone. Repeated rows
    stay; columns already named like a result are replaced.
    """
    measured = add_columns(docs, ", ".join(f"{name} long" for name in MEASUREMENTS),
                           lambda: measure, text_column)
    bits = [F.when(rule.fails(F.col), F.lit(1 << place)).otherwise(0) for place, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def passes(policy: str = WEB_TEXT, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row passes a policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str = WEB_TEXT) -> DataFrame:
    """For each rule of a policy: documents that fail it, that fail nothing else (and so would
    come back without it), and that pass the policy without it.

    The ledger is first summed to one row for each bit pattern, so only those few rows move.
    """
    mask = rule_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count("*").alias("documents"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_mask([name])).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    each = patterns.select("bits", "documents", F.inline(rules))
    count_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))
    others = F.col("bits").bitwiseAND(F.bitwise_not("bit"))
    return each.groupBy("rule").agg(
        count_if(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        count_if(F.col("bits") == F.col("bit")).alias("n_failed_alone"),
        count_if(others == 0).alias("n_kept_without"),
    )


def keep_good(docs: DataFrame, policy: str = WEB_TEXT, text_column: str = "text") -> DataFrame:
    """The documents that pass a policy, with the columns they came with."""
    untouched = without(docs, LEDGER)
    clashing = [name for name in docs.columns if name not in untouched]
    held = docs.withColumn("_given", F.struct(*clashing)) if clashing else docs
    return quality_ledger(held, text_column).where(passes(policy)).select(
        *[name if name in untouched else F.col("_given")[name].alias(name) for name in docs.columns])
