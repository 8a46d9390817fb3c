"""Quality rules, languages, shards and the pipeline."""

import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from ridepulse.llm import language_id, sharding


def measured_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_unknown_words_fall_back_to_shorter_grams():
    import numpy as np

    model = language_id.LanguageModel(["x", "y"], np.array([0.5, 0.5]), {"abc": 0}, {"qu": 1, "q": 2},
                                      np.array([[-1.0, -9.0], [-9.0, -1.0], [-1.0, -9.0]]))
    predict = language_id.Predictor(model).predict
    assert predict("ABC")[0] == "x"  # a known word
    assert predict("quz")[0] == "y"  # its longest known part
    assert predict("qz")[0] == "x"  # a single letter


def test_gram_counts_equal_plain_counting(spark):
    rows = [("Ab ab ba, ñandú ñandú a", "x"), ("a 𝒳𝒳 über-über", "x"), ("ab", "y"), ("", "y"), (None, "x"), ("ab", None)]
    expected = Counter()
    for text, lang in rows:
        for word in re.findall(r"[^\W\d_]+", (text or "").lower()) if lang else []:
            expected[lang, 0, word] += 1
            expected.update((lang, size, f" {word} "[i:i + size]) for size in range(1, 5) for i in range(len(word) + 3 - size))
    got = language_id.count_grams(spark.createDataFrame(rows * 3, "text string, lang string")).collect()
    assert len(got) == len(expected) and all(row.n == 3 * expected[row.lang, row.size, row.gram] for row in got)


def test_signs_of_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([(i, f"the cat sat {i}", "en") for i in range(5)], "doc_id int, text string, lang string")
    predict = language_id.Predictor(language_id.train(docs)).predict
    assert [predict(text)[0] for text in ("½ ²³", "Ⅷ ① 12_3", "½ cup", "一")] == ["und", "und", "en", "en"]


def test_long_words_are_known_and_more_languages_take_no_entries_away(spark):
    long_word = "donau" * 12
    rows = [(f"{long_word} wort{lang} und so", f"l{lang}") for lang in range(40)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), max_entries=1000)
    for word in (long_word, "wort"):
        scores = model.scores[model.words[word]]
        assert scores.min() > model.scores.min()  # known in each language


def check_shards(docs, shards):
    rows = sharding.shard_documents(docs, shards).collect()
    assert len(rows) == docs.count()
    slots, sizes = {}, Counter()
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(0 <= shard < shards for shard in slots)
    return rows, sizes


def test_a_hot_group_of_copies_is_cut_and_small_groups_are_not(spark):
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") < 1500, F.lit("the same text again")).otherwise(F.concat(F.lit("text no "), F.floor(F.col("id") / 2))).alias("text"))
    rows, sizes = check_shards(copies, 6)
    assert max(sizes.values()) <= 1.02 * min(sizes.values())
    homes = {}
    for row in rows:
        homes.setdefault(row.text_crc32, set()).add(row.shard)
    assert Counter(map(len, homes.values()))[1] >= len(homes) - 6
