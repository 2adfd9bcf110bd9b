"""Fill-in-the-middle texts: exact round trips, and the parts found again by a plain reading of the text."""

from __future__ import annotations

import random
import re

from tessera.llm import fill_in_middle as fim

SCHEMA = "doc_id bigint, text string, form string, output string, restored int, n string"
TEXTS = [
    None, "", " ", "a", "é", "word", "two words", "漢字 and 😀😀 signs\n\n\tmixed", "1234 5678", "<P>", "has <M> inside", "nearly <P <S M> <", "a" * 5000, "é" * 3000,
    *("".join(random.Random(i).choices("ab <>PSM\né漢", k=i * 7)) for i in range(60)),
]


def test_every_text_comes_back(spark):
    docs = spark.createDataFrame([(i, t, "x", "y", 3, "z") for i, t in enumerate(TEXTS + TEXTS[:9])] + [(None, "no id here", *"xy", 1, "z")] * 2, SCHEMA)
    rows = fim.restored_texts(fim.fill_in_middle(docs)).collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "no id here" if r.doc_id is None else (TEXTS + TEXTS[:9])[r.doc_id] or ""
        assert r.restored == text and r.n == len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text))
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None
            continue
        prefix, middle, suffix = text[: r.prefix_chars], text[r.prefix_chars :][: r.middle_chars], text[r.prefix_chars + r.middle_chars :]
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if r.form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert not any(re.search(r"[A-Za-z]\Z", a) and re.match(r"[A-Za-z]", b) for a, b in ((prefix, middle + suffix), (middle, suffix)) if a)


def test_texts_with_a_sentinel_and_empty_tables_stay(spark):
    docs = spark.createDataFrame([(i, f"some {s} text") for i in range(50) for s in ("<P>", "<S>", "<M>")], "doc_id bigint, text string")
    assert {r.form for r in fim.fill_in_middle(docs, percent=100).collect()} == {"plain"}
    assert fim.restored_texts(fim.fill_in_middle(docs.limit(0))).count() == 0


def test_shares_of_the_forms_follow_the_settings(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'a few words of text' as text")
    forms = {r.form: r["count"] for r in fim.fill_in_middle(docs, percent=50, suffix_first_percent=30).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 2000) < 200 and abs(forms["spm"] - 600) < 120
