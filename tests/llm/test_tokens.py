"""Token ids and counts against the libraries that define them."""

import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridepulse.llm import bpe, token_counts

CHARS = "ab é1!'s  \n\t\x1c　漢😀́xyzTHE"


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(vocabulary), special_tokens={})


def ids_of(packed):
    return list(memoryview(packed).cast("I"))


def test_any_text_encodes_like_the_library(vocabulary, reference):
    encoder, decoder = bpe.Encoder(bpe.parse_ranks(vocabulary)), bpe.Decoder(bpe.parse_ranks(vocabulary))

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.one_of(st.sampled_from(CHARS), st.characters(exclude_categories=["Cs"])), max_size=60))
    def check(text):
        packed = encoder.encode(text)
        assert ids_of(packed) == reference.encode_ordinary(text) and decoder.decode(packed) == text

    check()


def test_tables_may_be_emptied_at_any_time(monkeypatch, vocabulary, reference):
    monkeypatch.setattr(bpe, "MAX_STATES", 50)
    monkeypatch.setattr(bpe, "MAX_PIECES", 20)
    monkeypatch.setattr(bpe, "LONG_TEXT", 500)
    encoder = bpe.Encoder(bpe.parse_ranks(vocabulary))
    texts = [" ".join(f"thesaurus{i * j}es unendlich{i % 7}keiten" for i in range(5 * j)) for j in range(40)]
    for _ in range(2):
        assert list(map(ids_of, encoder.encode_all(texts))) == reference.encode_ordinary_batch(texts)


def test_an_unbroken_piece_of_a_million_letters_needs_few_states(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "MAX_STATES", 5_000)
    ranks, rng = bpe.parse_ranks(vocabulary), random.Random(5)
    encoder, text = bpe.Encoder(ranks), "".join(rng.choices("etaoinshrdluäß", k=1_000_000))
    most, forget = [], encoder.transducer._forget

    def forgetting(held):
        most.append(len(encoder.transducer.states))
        return forget(held)

    monkeypatch.setattr(encoder.transducer, "_forget", forgetting)
    packed = encoder.encode(text)
    assert bpe.Decoder(ranks).decode(packed) == text and not encoder.pieces
    assert len(most) > 1 and max(*most, len(encoder.transducer.states)) <= 5_000
    # the start of the text is compared with the library's ids, away from where it is cut
    start = text[:2_000]
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert ids_of(packed)[:400] == library.encode_ordinary(start)[:400]


def test_characters_split_between_chunks_decode_whole(monkeypatch, vocabulary):
    monkeypatch.setattr(bpe, "DECODE_CHUNK", 1)
    ranks = bpe.parse_ranks(vocabulary)
    text = "漢字😀é" * 5
    packed = b"".join(ranks[bytes([byte])].to_bytes(4, "little") for byte in text.encode())
    assert bpe.Decoder(ranks).decode(packed) == text
    assert bpe.Decoder(ranks).decode(packed[:4]) == "�"


def test_chunks_splice_at_common_boundaries():
    json = token_counts.read_tokenizer()
    library, rng = Tokenizer.from_str(json), random.Random(3)
    counter = token_counts.TokenCounter(json, chunk=40, overlap=4)
    for length in (41, 100, 400):
        for _ in range(150):
            text = "".join(rng.choice([*CHARS, "<|endoftext|>", "     "]) for _ in range(length))
            assert counter.count(text) == len(library.encode(text, add_special_tokens=False))
    unbroken = "nospaceatall" * 100
    assert counter.count(unbroken) == len(library.encode(unbroken, add_special_tokens=False))


