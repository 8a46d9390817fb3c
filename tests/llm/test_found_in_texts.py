"""Secrets and personal data against plain regular expressions."""

import re

from pyspark.sql import functions as F

from ridepulse.llm.personal_data import ADDRESS, CONTEXT_CHARS, find_personal_data, good_patterns, located


def secrets_by_hand(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.A)
        if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def personal_by_hand(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    forms = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: max(map(int, s.split("."))) <= 255),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    found = [(m.start(), kind, m.end()) for kind, (form, valid) in enumerate(forms)
             for m in re.finditer(form, text) if valid(m[0])]
    return [(("email", "ip", "card", "phone")[kind], start, end) for start, kind, end in sorted(found)]


def test_context_discovers_identifiers_that_no_known_form_covers(spark):
    # Invented people and numbers: e-mail addresses teach "reach me" and "my contact".
    texts = [f"please reach me: user{i}@example.com thanks" for i in range(8)]
    texts += ["please reach me: ZX-993817 thanks", "order number 5552219987 shipped"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: [(s.kind, s.start, s.end) for s in row.personal_data] for row in find_personal_data(docs).collect()}
    assert found[8] == [("id", 17, 26)] and found[9] == []


def test_one_word_labels_teach_and_find(spark):
    # Invented addresses and numbers.
    texts = [f"Contact: user{i}@example.com" for i in range(8)]
    texts += ["Contact: ZX-993817", "Tax: 123456789; contact: X1234567", "Tax: AB123456"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: [(s.kind, s.start, s.end) for s in row.personal_data] for row in find_personal_data(docs).collect()}
    assert found[8] == [("id", 9, 18)] and found[9] == [("id", 25, 33)] and found[10] == []


def test_places_and_contexts_of_many_matches(spark):
    # Invented addresses; more of them than a block of running totals holds.
    text = "é " + " ".join(f"{'so' * (i % 40)} 10.0.{i % 256}.{i % 7}" for i in range(3000))
    spans = spark.createDataFrame([(text,), ("none",), ("",)], "text string").select(
        located(F.col("text"), ADDRESS).alias("spans")).collect()
    expected, past, at = [], "", 0
    for match in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text):
        past = (past + text[at:match.start()])[-CONTEXT_CHARS:]
        expected.append((match.start(), match.end(), match[0], past))
        past, at = past + "0", match.end()
    assert [tuple(span) for span in spans[0].spans] == expected
    assert spans[1].spans == spans[2].spans == []


def test_discovery_goes_on_until_nothing_new_is_found(spark):
    # Invented labels: each shares its values with the next one only.
    mentions = [("label0", f"v0-{i}", True) for i in range(5)]
    for step in range(6):
        mentions += [(f"label{step}", f"v{step + 1}-0", False)] if step else [("label0", "v1-0", False)]
        mentions += [(f"label{step + 1}", f"v{step + 1}-0", False)] + [(f"label{step + 1}", f"s{step}-{i}", True) for i in range(4)]
    mentions += [("other", "v9", False)]
    found = good_patterns(spark.createDataFrame(mentions, "pattern string, value string, known boolean"))
    assert {row.pattern for row in found.collect()} == {f"label{i}" for i in range(7)}
