"""The audit of sources against plain counting in whole numbers."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from tessera.llm import source_divergence as audit

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, p int, value int"


def expected_rows(rows: list[tuple], least: int) -> set[tuple]:
    counts, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = set()
    for lang, docs in held.items():
        kept = [t for t, n in docs.items() if n >= least]
        sources = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((collections.Counter(c) for c in sources.values()), collections.Counter()))
        each = {s: shares(c) for s, c in sources.items()}
        for s, p in each.items():
            gap = lambda q, t: (p[t] - q[t]) ** 2 // (p[t] + q[t])
            pairs = [(-sum(gap(q, t) for t in kept), o.encode()) for o, q in each.items() if o != s]
            terms = [(-gap(whole, t), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return found


def test_audit_matches_plain_counting(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abYZé漢", k=rng.choice((1, 3, 5, 8, 9, 16, 17, 30)))) for _ in range(80)] + ["x" * 700]
    rows = [
        (i, " ".join(rng.choices(words[: 20 + i % 60], k=rng.randint(0, 90))), rng.choice(("en", "de", None)), rng.choice("ab漢") if i % 9 else None, "t", 1, 2)
        for i in range(300)
    ]
    rows += [rows[5]] * 3 + [(900, None, "en", "silent", "t", 1, 2), (901, "...", "fr", "a", "t", 1, 2), (902, "rare", "fr", "b", "t", 1, 2), (None, "x" * 700, None, None, "t", 1, 2)]
    got = audit.audit_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected_rows(rows, 10)


def test_empty_table(spark):
    assert audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("texts", [[b""], [b"", b"a"], [b"ab" * 40, b"ab " * 3, b"abababab abababab0"]])
def test_terms_of_all_lengths_are_counted(texts):
    found = {(g, bytes(t)): (n, d) for part in audit.count_terms(texts, np.arange(len(texts), dtype=np.int32)) for g, t, n, d in zip(*part)}
    assert found == {(i, t): (n, 1) for i, text in enumerate(texts) for t, n in collections.Counter(re.findall(rb"[a-z]+", text)).items()}


def test_radix_order_is_stable():
    rng = np.random.default_rng(2)
    first, second = rng.integers(0, 3, 5000).astype(np.uint64) << np.uint64(60), rng.integers(0, 2**64, 5000, dtype=np.uint64) >> np.uint64(50)
    assert audit.radix_order([first, second]).tolist() == np.lexsort((second, first)).tolist()
