"""Near-duplicates, components and benchmark passages against brute force."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from ridepulse.llm.decontamination import drop_contaminated, find_passages, matched_items, matched_words
from ridepulse.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, tree_of_close
from ridepulse.operators.components import connected_components


def fingerprint_by_hand(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints, bits=2):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    ordered = sorted(prints)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if (a ^ b).bit_count() <= bits:
                group[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_dense_lists_keep_every_link():
    rng = random.Random(5)
    base = rng.getrandbits(63)
    entries = list({base ^ (rng.getrandbits(8) | rng.getrandbits(8) << 40) & rng.getrandbits(64) for _ in range(400)})
    trees = tree_of_close(entries, 2)
    root = groups_by_hand(entries)
    assert len(trees) == len(entries) - len(set(root.values()))
    assert all(root[a] == root[b] and (a ^ b).bit_count() <= 2 for a, b in trees)


def test_links_across_the_sign_bit():
    def signed(value):
        return value - (1 << 64) if value >> 63 else value

    base = random.Random(6).getrandbits(63)
    for bit in range(63):
        near, far = signed(base ^ (1 << 63 | 1 << bit)), signed(base ^ 0xFF << 56)
        assert tree_of_close([base, near], 2) == [(base, near)]
        assert [set(link) for link in tree_of_close([base, near, signed(base ^ 0xFF << 48)], 2)] == [{base, near}]
        assert tree_of_close([base, far], 2) == []


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"w{i * i % 97}" for i in range(500))
    whole = fingerprint(text, 3)
    monkeypatch.setattr("ridepulse.llm.simhash.HASHES_AT_ONCE", 7)
    assert fingerprint(text, 3) == whole and whole % 2**64 == fingerprint_by_hand(text)


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1, 7)] + [(7, 1), (1, 7), (50, 50), (None, 3)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 8)}, 50: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def words_by_hand(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def hits_by_hand(text, items):
    words, hit, found = words_by_hand(text), set(), set()
    for item, item_text in items:
        passage = words_by_hand(item_text)
        size = min(13, len(passage))
        windows = {tuple(passage[i:i + size]) for i in range(len(passage) - size + 1)} if passage else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def check_hits(docs, items, benchmark, **options):
    found = find_passages(docs, benchmark, **options).select(
        "doc_id", "n_words", matched_words(F.col("matches")).alias("hit"), matched_items(F.col("matches")).alias("items"))
    expected = sorted((row.doc_id or -1, *hits_by_hand(row.text, items)) for row in docs.select("doc_id", "text").collect())
    assert sorted((r.doc_id or -1, r.n_words, r.hit, r.items) for r in found.collect()) == expected


def test_slack_finds_edited_passages(spark):
    passage = [f"p{i}" for i in range(15)]
    edited = passage[:6] + ["added"] + passage[6:]
    docs = spark.createDataFrame([(1, " ".join(edited)), (2, " ".join(reversed(passage)))], "doc_id int, text string")
    benchmark = spark.createDataFrame([("x", " ".join(passage))], "item_id string, text string")
    found = {row.doc_id: row.matches for row in find_passages(docs, benchmark, slack=1).collect()}
    assert {m.exact for m in found[1]} == {False} and found[2] == []


def test_only_contaminated_documents_go(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    filler = " ".join(f"f{i}" for i in range(247))
    docs = spark.createDataFrame([(1, passage), (2, f"{filler} {passage}"), (3, f"{filler} x {passage}"), (4, None)],
                                 "doc_id int, text string")
    kept = drop_contaminated(docs, spark.createDataFrame([("x", passage)], "item_id string, text string"))
    assert sorted(row.doc_id for row in kept.collect()) == [3, 4]
