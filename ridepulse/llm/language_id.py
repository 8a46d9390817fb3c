"""Identify the language of texts by their words, and by character n-grams where a word is unknown.

Training counts words and n-grams over all labelled documents. A model keeps those whose share of
their language's text is above a floor, which bounds its size: at most 1 / floor entries of a
language can have such a share, however many languages there are. A known word is scored by its log
frequency in each language; for an unknown one the longest n-grams that the model knows are used,
from four characters down to one.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.batches import add_columns, forget_others, kept
from ridepulse.llm.tables import saved

LETTERS_AND_SIGNS = re.compile(r"[^\W\d_]+")  # the signs are those of numbers, such as ½, ² and Ⅷ
WHOLE_WORD = 0  # the size under which words are counted; others are n-gram lengths
LONGEST = 4
MAX_ENTRIES = 100_000  # of each language, over all sizes
COUNTS_AT_ONCE = 300_000
CHARS_AT_ONCE = 4_000_000  # of the words counted at once
KNOWN_WORDS = 300_000
WORDS_OF_PROOF = 10  # more words don't make a prediction surer
UNDETERMINED = "und"


def letter_runs(text: str | None) -> list[str]:
    """The words of a text in lower case: its longest runs of letters."""
    words = LETTERS_AND_SIGNS.findall((text or "").lower())
    if "".join(words).isalpha():
        return words
    return [part for word in words for part in "".join(c if c.isalpha() else " " for c in word).split()]


@dataclass
class LanguageModel:
    """``words`` and ``grams`` lead to a row of ``scores``, which has a log frequency for each language."""

    languages: list[str]
    priors: np.ndarray
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def count_grams(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(lang, size, gram, n) over all documents; each task sums its own counts before they move."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(letter_runs(text))
                if sum(map(len, words.values())) >= COUNTS_AT_ONCE:
                    yield from _counted(words)
                    words = {}
            if sum(sum(map(len, counts)) for counts in words.values()) >= CHARS_AT_ONCE:
                yield from _counted(words)
                words = {}
        yield from _counted(words)

    labelled = docs.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    return labelled.where("lang is not null and text is not null") \
        .mapInArrow(run, "lang string, size int, gram string, n long") \
        .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n"))


def _counted(words: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, counts in words.items():
        for size, grams, times in _grams(list(counts), np.fromiter(counts.values(), np.int64, len(counts))):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array([size] * len(grams), pa.int32()),
                 pa.array(grams, pa.string()), pa.array(times, pa.int64())],
                names=["lang", "size", "gram", "n"])


def _grams(words: list[str], times: np.ndarray) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """(size, grams, how often each occurs) of words that occur ``times`` each, with a space around."""
    yield WHOLE_WORD, words, times
    if not words:
        return
    text = f" {'  '.join(words)} "
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends, weights = np.repeat(lengths.cumsum(), lengths), np.repeat(times, lengths)
    # A gram's key joins two numbers: those of its first two letters, and of the rest.
    pairs = np.unique(letters[:-1] << np.uint64(32) | letters[1:], return_inverse=True)[1].astype(np.uint64)
    keys = {1: letters, 2: pairs, 3: pairs[:-1] << np.uint64(32) | letters[2:],
            4: pairs[:-2] << np.uint64(32) | pairs[2:]}
    for size in range(1, LONGEST + 1):
        inside = np.flatnonzero(np.arange(size, len(text) + 1) <= ends[:len(text) + 1 - size])
        _, first, which = np.unique(keys[size][inside], return_index=True, return_inverse=True)
        found = np.zeros(len(first), np.int64)
        np.add.at(found, which, weights[inside])
        yield size, [text[at:at + size] for at in inside[first].tolist()], found


def train(docs: DataFrame, lang_column: str = "lang", text_column: str = "text",
          max_entries: int = MAX_ENTRIES) -> LanguageModel:
    """A model from all rows that have a language and a text.

    The counts stay in Spark. Only entries above the floor come to the driver, ``max_entries`` of
    each language at most. Without labelled texts the model knows no language.
    """
    counts, _ = saved(count_grams(docs, lang_column, text_column), "grams")
    totals = {(row.lang, row.size): row.n for row in counts.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in totals})
    if not languages:
        return LanguageModel([], np.zeros(0), {}, {}, np.zeros((0, 0)))
    floor = (LONGEST + 1) / max_entries
    spark = docs.sparkSession
    least = spark.createDataFrame([(*key, math.ceil(n * floor)) for key, n in totals.items()],
                                  "lang string, size int, least long")
    frequent = counts.join(F.broadcast(least), ["lang", "size"]).where("n >= least").drop("least").toArrow()
    words: dict[str, int] = {}
    grams: dict[str, int] = {}
    rows, columns, values = [], [], []
    for lang, size, gram, n in zip(*(frequent.column(name).to_pylist() for name in ("lang", "size", "gram", "n"))):
        rows.append((words if size == WHOLE_WORD else grams).setdefault(gram, len(words) + len(grams)))
        columns.append(languages.index(lang))
        values.append(math.log(n / totals[lang, size]))
    scores = np.full((len(words) + len(grams), len(languages)), math.log(floor / 2))  # rarer than the floor
    scores[rows, columns] = np.maximum(values, math.log(floor / 2))
    share = np.array([totals.get((lang, 1), 0) for lang in languages], float)
    return LanguageModel(languages, share / max(1, share.sum()), words, grams, scores)


class Predictor:
    """Predicts languages with one model; remembers the scores of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.table = np.zeros((1024, len(self.model.languages)), np.float32)

    def _rows(self, word: str) -> list[int]:
        """The model's rows for a word: its own, or those of the longest grams that are known."""
        if (row := self.model.words.get(word)) is not None:
            return [row]
        marked, known = f" {word} ", self.model.grams
        for size in range(LONGEST, 0, -1):
            if rows := [known[gram] for i in range(len(marked) - size + 1) if (gram := marked[i:i + size]) in known]:
                return rows
        return []

    def _score_new(self) -> None:
        """Store the log frequencies, less their mean, of words met for the first time."""
        rows = [(number, found) for number, word in self.numbers.new if (found := self._rows(word))]
        self.numbers.new.clear()
        while len(self.numbers) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        if rows:
            numbers, found = zip(*rows)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            scores = self.model.scores[np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())]
            means = np.add.reduceat(scores, sizes.cumsum() - sizes) / sizes[:, None]
            self.table[list(numbers)] = means - means.mean(axis=1, keepdims=True)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` and 0 if there is no letter or no language."""
        words = letter_runs(text)
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0
        if len(self.numbers) >= KNOWN_WORDS:
            self._forget()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            self._score_new()
        mean = self.table.take(numbers, axis=0).mean(axis=0, dtype=np.float64)
        logits = mean * min(len(words), WORDS_OF_PROOF) + np.log(self.model.priors + 1e-9) / len(words)
        chances = np.exp(logits - logits.max())
        best = int(chances.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())


class _Numbers(dict):
    """A number for each word; ``new`` lists those that have no scores yet."""

    def __init__(self):
        super().__init__()
        self.new: list[tuple[int, str]] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append((number, word))
        return number


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Each document with ``lang_pred`` and ``score`` (0 to 1), from its text alone.

    Texts that are null or have no letter are ``und`` with score 0. Equal texts get equal results,
    ties go to the language first in the alphabet, and repeated rows stay. Columns already named
    like a result are replaced. The model, of bounded size, is sent to each executor once.
    """
    sent, key = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex
    return add_columns(docs, "lang_pred string, score double",
                       lambda: kept(key, lambda: Predictor(sent.value)).predict, text_column, keeps=key)
