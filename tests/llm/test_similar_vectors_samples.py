"""Similar documents, vector codes and importance samples against plain versions of their rules."""

import hashlib
import math
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm import importance, minhash, reports, vector_codes


def plain_sets(rows, shingle_words):
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(shingle_words, len(words))
        yield doc_id, {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def plain_groups(rows, shingle_words):
    """(id, set size, smallest id reachable) by comparing every pair."""
    sets = [(doc_id, found) for doc_id, found in plain_sets(rows, shingle_words) if doc_id is not None]
    group = {doc_id: doc_id for doc_id, _ in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((root(i), root(j)))
            group[high] = low
    return sorted((doc_id, len(found), root(doc_id)) for doc_id, found in sets)


def families(seed, words_each=60):
    """Made-up texts: families of copies with a few words changed, some in chains."""
    rng, rows = random.Random(seed), []
    for family in range(12):
        text = [f"w{rng.randrange(500)}" for _ in range(words_each)]
        for _ in range(rng.choice([1, 2, 5, 25])):
            changed = list(text)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(10_000)}"
            rows.append((rng.randrange(1 << 40), " ".join(changed)))
            if family % 3 == 0:
                text = changed
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_of_similar_documents_equal_those_of_all_pairs(spark, seed):
    rows = families(seed)
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    assert sorted(map(tuple, got.collect())) == plain_groups(rows, 4)


def test_large_families_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "MEMBERS_AT_ONCE", 7)
    rows = families(3)
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4)
    assert sorted(map(tuple, got.collect())) == plain_groups(rows, 4)


def test_a_family_gives_no_more_links_than_members(monkeypatch):
    """All 300 made-up members are similar to each other: 45,000 pairs, which 299 links join."""
    monkeypatch.setattr(minhash, "COLUMNS_AT_ONCE", 50)
    rng = np.random.default_rng(6)
    sets = [np.unique(np.append(np.arange(10, 200), rng.integers(300, 10_000, 5))).astype(np.uint64) for _ in range(300)]
    assert minhash.shared_shingles(sets[:9], sets).tolist() == [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:9]]
    members = pa.table({"b": np.arange(301), "shingles": [one.tobytes() for one in [*sets, np.arange(90, dtype=np.uint64)]]})
    links = minhash.joined_members(members.slice(0, 100), members.slice(100), 80)
    assert sorted(links.column("b").to_pylist()) == list(range(1, 300)) and set(links.column("a").to_pylist()) == {0}


def test_signatures_within_the_threshold_share_a_bucket(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1 << 16, minhash.CHUNKS * minhash.CHUNK_VALUES).astype(np.uint16)
    rows = [(0, 1, bytearray(values.tobytes()))]
    for node in range(1, 200):
        other = values.copy()
        other[rng.choice(len(other), 2 * minhash.CHUNKS - 1, replace=False)] ^= 1
        rows.append((node, 1, bytearray(other.tobytes())))
    entries = minhash.index_entries(spark.createDataFrame(rows, "node long, n_shingles long, signature binary"))
    first = entries.where("node = 0").select("bucket")
    assert entries.join(first, "bucket").select("node").distinct().count() == 200


def plain_codes(rows, rounds=4):
    kept = [(i, label, np.floor(np.array(v, float) * 1024).astype(int).reshape(4, -1)) for i, v, label in rows
            if v is not None and len(v) and all(x is not None and math.isfinite(x) for x in v)]
    books = np.array([v for _, _, v in sorted(kept, key=lambda row: row[0])[:256]]).transpose(1, 0, 2)

    def assign():
        return [[min((int(((entry - v[part]) ** 2).sum()), at) for at, entry in enumerate(books[part]))
                 for part in range(4)] for _, _, v in kept]

    for _ in range(rounds):
        found, new = assign(), books.copy()
        for part in range(4):
            for at in range(books.shape[1]):
                own = [row[2][part] for row, near in zip(kept, found) if near[part][1] == at]
                if own:
                    new[part, at] = np.sum(own, axis=0) // len(own)
        books = new
    return sorted((i, "".join(f"{at:02x}" for _, at in near), sum(d for d, _ in near))
                  for (i, _, _), near in zip(kept, assign())), books


@pytest.mark.parametrize("n", [40, 400])
def test_vector_codes_equal_a_plain_search(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, [round(float(x), 2) for x in rng.normal(size=8)], int(i % 3) if i % 5 else None) for i in range(n)]
    rows += [(n + 1, None, 1), (n + 2, [float("nan")] * 8, 1), (n + 3, [None] * 8, 1), (n + 4, [float("inf")] * 8, 1)]
    rows += [(n + 5 + i, rows[7][1], 2) for i in range(50)]  # ties and repeated vectors
    codes, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    want, want_books = plain_codes(rows)
    assert sorted((row.vec_id, row.entries.hex(), row.error) for row in codes.collect()) == want
    assert (books == want_books).all()


def test_vector_report_adds_up_errors_by_label(spark, sf0001):
    rows = reports.compressed_vectors(spark, sf0001).collect()
    source = [(row.vec_id, row.embedding, row.label) for row in reports.read(spark, sf0001, "embeddings").collect()]
    want, books = plain_codes(source)
    assert sorted((row.vec_id, row.code, row.error) for row in rows) == want
    labels, total = {i: label for i, _, label in source}, {}
    for i, _, error in want:
        total[labels[i]] = total.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for x in books.reshape(-1)).encode()).hexdigest()
    assert all(row.label_error == total[labels[row.vec_id]] and row.codebooks_sha256 == digest for row in rows)


def test_empty_vector_tables(spark):
    empty = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress(empty)
    assert codes.count() == 0 and books.size == 0


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(gram.encode()) % 10_000 for gram in grams]


def plain_sample(docs, target):
    found = [(doc_id, *plain_features(text)) for doc_id, text in docs]
    s, t = np.zeros(10_000, int), np.zeros(10_000, int)
    for _, _, buckets in found:
        np.add.at(s, buckets, 1)
    for text in target:
        np.add.at(t, plain_features(text)[1], 1)
    gains = [math.floor(1000 * math.log((int(t[b]) + 1) * (int(s.sum()) + 10_000) / ((int(s[b]) + 1) * (int(t.sum()) + 10_000))))
             for b in range(10_000)]
    rows = []
    for doc_id, n_words, buckets in found:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        rows.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n_words])
    order = sorted((row for row in rows if row[5] >= 20), key=lambda row: (-row[3], -1 if row[0] is None else row[0]))
    for rank, row in enumerate(order[:5 * len(order) // 100], 1):
        row[4] = rank
    return sorted((tuple(row[:5]) for row in rows), key=str)
