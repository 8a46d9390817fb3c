"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks.

The merges are compiled into a finite-state transducer that is built lazily while text runs
through it. Two facts about BPE make this possible: the encoding of a prefix that ends at a token
boundary is the prefix of the encoding, and a token sequence is the encoding exactly if merging
any two neighbours alone leaves them apart. So every position of a piece has one last token, and
the transducer only has to remember the boundaries at which a longer token may still begin. Tokens
on which all of these agree are final and are emitted, so a long piece is never held back whole.

A step is computed the first time it is met and then looked up in packed arrays. Pieces that a
batch of texts brings for the first time run through the transducer side by side, a byte of each
at a time. Tables are emptied when they reach a fixed size, also in the middle of a piece, and
then keep what is in use, so memory stays bounded on any text.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Iterable
from functools import cached_property
from itertools import islice

import numpy as np
import regex
from pyspark.sql import DataFrame

from ridepulse.llm.batches import add_columns, add_columns_at_once, kept

# How the text is cut into pieces before merging: contractions, words, numbers, other characters
# and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NEVER = 1 << 62
NO_TOKEN = -1  # before the first byte of a piece
MAX_STATES = 160_000
STEP_BITS = 20  # the step table has 2 ** STEP_BITS places, of which at most 5/8 are taken
MAX_PIECES = 110_000
LONG_PIECE = 64  # characters; longer pieces hardly ever repeat and are not remembered
PIECES_AT_ONCE = 20_000
LONG_TEXT = 1_000_000  # characters; the pieces of longer texts are not listed all at once
LOOKAHEAD = 1024  # bytes after which final tokens of a long piece are emitted
DECODE_CHUNK = 65_536  # tokens decoded at a time


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from lines of "base64 rank"."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``, or the multilingual one in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


class StepTable:
    """Steps of the transducer in packed arrays: (state, byte) to the next state and the last token.

    Open addressing: a key lies at the first free place from its hash on. Key 0 is a free place.
    """

    MIX = 0x9E3779B97F4A7C15

    def __init__(self):
        places = 1 << STEP_BITS
        self.keys, self.states, self.tokens = (np.zeros(places, kind) for kind in (np.uint64, np.int32, np.int32))
        self.clear()

    def clear(self) -> None:
        self.keys[:] = 0
        self.taken = 0

    def full(self, more: int) -> bool:
        return self.taken + more > 5 << STEP_BITS - 3

    @staticmethod
    def key(state, byte):
        return (state << 8 | byte) + 1

    def place(self, key: int) -> int:
        """Where the key is, or the free place for it."""
        at, keys = (key * self.MIX & (1 << 64) - 1) >> 64 - STEP_BITS, self.keys
        while (there := keys.item(at)) and there != key:
            at = at + 1 & (1 << STEP_BITS) - 1
        return at

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The same for many keys."""
        at = (keys * np.uint64(self.MIX) >> np.uint64(64 - STEP_BITS)).astype(np.int64)
        there = self.keys[at]
        off = np.flatnonzero((there != keys) & (there != 0))
        while len(off):
            at[off] = at[off] + 1 & (1 << STEP_BITS) - 1
            there = self.keys[at[off]]
            off = off[(there != keys[off]) & (there != 0)]
        return at

    def put(self, key: int, state: int, token: int) -> None:
        at = self.place(key)
        self.keys[at], self.states[at], self.tokens[at] = key, state, token
        self.taken += 1


class MergeTransducer:
    """Turns the bytes of pieces into tokens, left to right."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.lengths = np.zeros(max(self.tokens) + 1, np.int64)
        self.lengths[list(self.tokens)] = list(map(len, self.tokens.values()))
        self.steps = StepTable()
        self.states: list[tuple] = []
        self._forget([])

    def _forget(self, held: Iterable[int]) -> list[int]:
        """Empty all tables but for the states ``held``, and give these their new numbers.

        A state is the bytes since the oldest open boundary, then each open boundary's offset in
        them and the token that ends there. State 0 is the start of a piece.
        """
        kept_states = [self.states[state] for state in held]
        self.edges: dict[bytes, tuple] = {}
        self.apart: dict[int, bool] = {}
        self.states, self.numbers = [], {}
        self.steps.clear()
        self._number((b"", 0, NO_TOKEN))
        return list(map(self._number, kept_states))

    def _number(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return number

    def _full(self, more: int) -> bool:
        return len(self.states) + more > MAX_STATES or self.steps.full(more)

    def _edges(self, token: bytes) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
        """How the first and the last part of a token grow while its bytes merge: (rank of the
        merge, part) in the order of the merges, from a single byte to the whole token."""
        if (known := self.edges.get(token)) is None:
            parts = [token[i:i + 1] for i in range(len(token))]
            first, last = [(-1, parts[0])], [(-1, parts[-1])]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    first.append((rank, parts[0]))
                if i == len(parts) - 1:
                    last.append((rank, parts[-1]))
            known = self.edges[token] = first, last
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether both tokens form and nothing merges across their border before they have.

        Merges happen in the order of their ranks, the leftmost first among equals, so it is
        enough to follow the two parts that touch the border.
        """
        pair = left << 32 | right
        if (known := self.apart.get(pair)) is None:
            if len(self.apart) >= MAX_STATES:
                self.apart.clear()
            known = self.apart[pair] = self._border_holds(self.tokens.get(left, b""), self.tokens[right])
        return known

    def _border_holds(self, left: bytes, right: bytes) -> bool:
        ends = self._edges(left)[1] if left else [(-1, b"")]
        starts = self._edges(right)[0]
        if ends[-1][1] != left or starts[-1][1] != right:
            return False  # a token that merging its own bytes never forms
        i = j = 0
        while True:
            next_left = ends[i + 1][0] if i + 1 < len(ends) else NEVER
            next_right = starts[j + 1][0] if j + 1 < len(starts) else NEVER
            across = self.ranks.get(ends[i][1] + starts[j][1], NEVER) if left else NEVER
            if across < next_left and across <= next_right and across != NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _add_step(self, state: int, byte: int) -> None:
        tail, *boundaries = self.states[state]
        tail += bytes([byte])
        ahead, ending = [], None
        for start, last in zip(boundaries[::2], boundaries[1::2]):
            part = tail[start:]
            if part in self.beginnings:
                ahead += [start, last]
            if ending is None and (token := self.ranks.get(part)) is not None and self._stay_apart(last, token):
                ending = token
        if ending is None:
            raise ValueError("the ranks do not hold every byte")
        ahead += [len(tail), ending]
        cut = ahead[0]
        new = tail[cut:], *[x - cut if i % 2 == 0 else x for i, x in enumerate(ahead)]
        self.steps.put(self.steps.key(state, byte), self._number(new), ending)

    def _advance(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and last tokens after one byte more of each piece."""
        keys = self.steps.key(states, data).astype(np.uint64)
        at = self.steps.places(keys)
        absent = self.steps.keys[at] == 0
        if absent.any():
            unknown = np.unique(keys[absent])
            if self._full(len(unknown)):
                held, back = np.unique(states, return_inverse=True)
                keys = self.steps.key(np.array(self._forget(held.tolist()))[back], data).astype(np.uint64)
                unknown = np.unique(keys)
            for key in unknown.tolist():
                self._add_step(key - 1 >> 8, key - 1 & 0xFF)
            at = self.steps.places(keys)
        return self.steps.states[at], self.steps.tokens[at]

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece; all pieces advance by a byte at a time."""
        pieces_by_length = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
        sizes = np.array([len(pieces[i]) for i in pieces_by_length])
        data = np.frombuffer(b"".join([pieces[i] for i in pieces_by_length]), np.uint8).astype(np.int64)
        ends = np.cumsum(sizes)
        starts, last = ends - sizes, np.zeros(len(data), np.int64)
        states = np.zeros(len(pieces), np.int64)
        for position in range(sizes[0]):
            running = np.searchsorted(-sizes, -position)  # pieces longer than this
            here = starts[:running] + position
            states[:running], last[here] = self._advance(states[:running], data[here])
        closing, at, begin = np.zeros(len(data), bool), ends, starts
        while len(at):  # from the last token of each piece back to its first
            closing[at - 1] = True
            at = at - self.lengths[last[at - 1]]
            left = at > begin
            at, begin = at[left], begin[left]
        packed, until = last[closing].astype("<u4").tobytes(), 4 * np.cumsum(closing)[ends - 1]
        out: list[bytes] = [b""] * len(pieces)
        for i, begin, end in zip(pieces_by_length, [0, *until[:-1].tolist()], until.tolist()):
            out[i] = packed[begin:end]
        return out

    def encode_long(self, piece: bytes) -> bytes:
        """Packed ids of one piece of any length, emitted as soon as they are final."""
        out, tokens, state = [], [], 0
        for byte in piece:
            at = self.steps.place(self.steps.key(state, byte))
            if not self.steps.keys.item(at):
                if self._full(1):
                    state, = self._forget([state])
                self._add_step(state, byte)
                at = self.steps.place(self.steps.key(state, byte))
            state = self.steps.states.item(at)
            tokens.append(self.steps.tokens.item(at))
            if len(tokens) % LOOKAHEAD == 0:
                agreed = self._agreed(state, tokens)
                out.append(self._final(tokens, agreed))
                del tokens[:agreed]
        return b"".join([*out, self._final(tokens, len(tokens))])

    def _agreed(self, state: int, tokens: list[int]) -> int:
        """The last position that all open boundaries lead back to."""
        tail, *boundaries = self.states[state]
        places = {len(tokens) - len(tail) + start for start in boundaries[::2]}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - len(self.tokens[tokens[last - 1]]))
        return places.pop()

    def _final(self, tokens: list[int], until: int) -> bytes:
        """Packed ids of the tokens before ``until``, found from the last back."""
        ids = []
        while until > 0:
            ids.append(tokens[until - 1])
            until -= len(self.tokens[ids[-1]])
        return np.array(ids[::-1], "<u4").tobytes()


class Encoder:
    """Texts to token ids, packed as little-endian 32-bit integers.

    Ids of pieces are remembered. When there are too many, those that the last texts did not use
    are dropped first.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = MergeTransducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN)
        self.pieces: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        short = iter(self._encode_pieces([self.split.findall(text) for text in texts if len(text) <= LONG_TEXT]))
        return [next(short) if len(text) <= LONG_TEXT else self._encode_long(text) for text in texts]

    def _encode_long(self, text: str) -> bytes:
        pieces, out = (found.group() for found in self.split.finditer(text)), []
        while part := list(islice(pieces, PIECES_AT_ONCE)):
            out += self._encode_pieces([part])
        return b"".join(out)

    def _encode_pieces(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.pieces) >= MAX_PIECES:
            self.older, self.pieces = self.pieces, {}
        unknown = []
        for piece in set().union(*texts).difference(self.pieces):
            if (ids := self.older.get(piece)) is not None:
                self.pieces[piece] = ids
            else:
                unknown.append(piece)
        once = self._learn(unknown)
        ids_of = self.pieces.__getitem__
        out = [b"".join(map(ids_of, pieces)) for pieces in texts]
        for piece in once:
            del self.pieces[piece]
        return out

    def _learn(self, unknown: list[str]) -> list[str]:
        """Encode pieces. Returns the long ones, which are to be forgotten after use."""
        ranks, runs, long = self.transducer.ranks, [], []
        for piece in unknown:
            raw = piece.encode()
            if (rank := ranks.get(raw)) is not None:  # a piece that is a token gives that token
                self.pieces[piece] = rank.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                self.pieces[piece] = self.transducer.encode_long(raw)
                long.append(piece)
            else:
                runs.append((piece, raw))
        for at in range(0, len(runs), PIECES_AT_ONCE):
            names, raws = zip(*runs[at:at + PIECES_AT_ONCE])
            self.pieces.update(zip(names, self.transducer.encode_all(raws)))
        return long


class Decoder:
    """Token ids back to text, a chunk of tokens at a time.

    A character may be spread over tokens and over chunks, so an incremental UTF-8 decoder keeps
    the bytes of an unfinished character until the next chunk. Bytes that are no UTF-8 become
    U+FFFD.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, packed: bytes) -> str:
        ids = memoryview(packed).cast("I")
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [utf8.decode(b"".join(map(self.tokens.__getitem__, ids[at:at + DECODE_CHUNK])))
                 for at in range(0, len(ids), DECODE_CHUNK)]
        return "".join([*parts, utf8.decode(b"", final=True)])


class _Codec:
    """Encoder and decoder of one vocabulary, each built when it is first needed."""

    def __init__(self, vocabulary: bytes):
        self.ranks = parse_ranks(vocabulary)

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.ranks)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.ranks)


def encode_documents(docs: DataFrame, vocabulary: bytes, text_column: str = "text") -> DataFrame:
    """Each document with ``token_ids``: its ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids (an empty value). Every row is encoded for itself, so
    repeated rows stay; a column already named ``token_ids`` is replaced.
    """
    def start():
        encode = kept(vocabulary, lambda: _Codec(vocabulary)).encoder.encode_all
        return lambda texts: [(ids,) for ids in encode([text or "" for text in texts])]

    return add_columns_at_once(docs, "token_ids binary", start, text_column, keeps=vocabulary)


def decode_documents(docs: DataFrame, vocabulary: bytes, ids_column: str = "token_ids") -> DataFrame:
    """Each row with ``decoded_text``, the text of its packed token ids; null ids give an empty
    text. A column already named ``decoded_text`` is replaced."""
    def start():
        decode = kept(vocabulary, lambda: _Codec(vocabulary)).decoder.decode
        return lambda ids: (decode(ids or b""),)

    return add_columns(docs, "decoded_text string", start, ids_column, keeps=vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: bytes, text_column: str = "text") -> DataFrame:
    """Each document with ``token_ids`` and with ``decoded_text``, the text that decoding them gives.

    The result is that of encoding and then decoding the documents. Both happen in one step, so
    that a task needs one Python process and one copy of the vocabulary instead of two.
    """
    def start():
        codec = kept(vocabulary, lambda: _Codec(vocabulary))
        encode, decode = codec.encoder.encode_all, codec.decoder.decode
        return lambda texts: [(ids, decode(ids)) for ids in encode([text or "" for text in texts])]

    return add_columns_at_once(docs, "token_ids binary, decoded_text string", start, text_column, keeps=vocabulary)
