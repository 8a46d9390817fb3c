"""Count the tokens that a tokenizer gives for whole texts, however long.

Huge texts are encoded in overlapping chunks. An encoding that begins in the middle of a text may
differ from that of the whole text at first, but both agree from a stable boundary on: one where
a word ends and white space follows, since no token and no rule of the tokenizer looks back across
it. The encodings of two neighbouring chunks are spliced at such a boundary in their overlap, which
both must show in their offsets; if there is none, the overlap is widened.

The same boundaries cut ordinary texts into words whose counts add up, so a word is encoded when
it is first met and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left

from pyspark.sql import DataFrame

from ridepulse.llm.batches import add_columns, kept

CHUNK = 32_768  # characters; longer texts are huge
OVERLAP = 512
MAX_WORDS = 500_000
MAX_WORD_CHARS = 64

# White space as tokenizers define it, which leaves out four separators that Python counts in.
_SPACE = r"[^\S\x1c-\x1f]"
_WORD = r"[\S\x1c-\x1f]"
CUT = re.compile(f"{_SPACE}*{_WORD}+|{_SPACE}+")
STABLE = re.compile(f"(?<={_WORD})(?={_SPACE})")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON at ``path``, or the byte-level BPE in the folder TOKENIZER_DIR names.

    It must split texts at white space, which may go to the word that follows.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


class TokenCounter:
    """Numbers of tokens by the tokenizer's defaults, without added special tokens."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.chunk, self.overlap = chunk, overlap
        self.words = _Words(self)

    def encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def count(self, text: str) -> int:
        if len(text) > self.chunk:
            return self.count_huge(text)
        return sum(map(self.words.__getitem__, CUT.findall(text)))

    def count_huge(self, text: str) -> int:
        """The sum over chunks of the tokens between two splices."""
        total, counted, begin, end = 0, 0, 0, self.chunk
        left = self.encode(text[:end]).offsets
        while end < len(text):
            overlap = self.overlap
            while True:
                at = max(begin, end - overlap)
                until = min(len(text), at + max(self.chunk, 2 * overlap))
                right = self.encode(text[at:until]).offsets
                splice = at > begin and _common_boundary(text, left, begin, right, at, end)
                if splice or at == begin:
                    break
                overlap *= 2
            if splice:
                total += bisect_left(left, (splice - begin,)) - counted
                counted = bisect_left(right, (splice - at,))
                left, begin, end = right, at, until
            else:  # the whole chunk has no boundary: take a longer one
                end = min(len(text), begin + 2 * (end - begin))
                left = self.encode(text[begin:end]).offsets
        return total + len(left) - counted


def _common_boundary(text: str, left: list, left_at: int, right: list, right_at: int, end: int) -> int | None:
    """The first stable position between ``right_at`` and ``end`` where tokens begin and end in
    both encodings."""
    for found in STABLE.finditer(text, right_at + 1, end):
        here = found.start()
        if here < end and all(
                not (i := bisect_left(offsets, (here - at,))) or offsets[i - 1][1] <= here - at
                for offsets, at in ((left, left_at), (right, right_at))):
            return here
    return None


class _Words(dict):
    """Token counts by word with the white space before it."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        count = len(self.counter.encode(word))
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = count
        return count


def count_tokens(docs: DataFrame, tokenizer_json: str, text_column: str = "text") -> DataFrame:
    """Each document with ``n_bytes`` (UTF-8) and ``n_tokens``.

    Null and empty texts have none. Repeated rows stay; columns already named like a result are
    replaced.
    """
    def start():
        count = kept(tokenizer_json, lambda: TokenCounter(tokenizer_json)).count
        return lambda text: (len((text or "").encode()), count(text or ""))

    return add_columns(docs, "n_bytes long, n_tokens long", start, text_column, keeps=tokenizer_json)
