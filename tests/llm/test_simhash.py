"""SimHash groups against a comparison of all fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from tessera.llm import simhash

SCHEMA = "doc_id bigint, text string, id string, fingerprint int, block string, n int"


def components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id linked with each id, from all pairs."""
    component = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2 and component[i] != component[j]:
                a, b = sorted((component[i], component[j]))
                component = {k: a if c == b else c for k, c in component.items()}
    return component


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÉé漢", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One  TWO", " one two ", "É a b\x0bc", "word " * 4000]
    for _ in range(15):
        base = rng.choices(words, k=200)
        for _ in range(8):
            copy = list(base)
            copy[rng.randrange(200)] = rng.choice(words)
            texts.append(rng.choice("  \n").join(copy))
    rows = [(i, t, "x", 1, "y", 2) for i, t in enumerate(texts)]
    got = simhash.similar_fingerprints(spark.createDataFrame(rows + rows[-3:] + [(None, "one two", "x", 1, "y", 2)], SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = components(prints)
    assert len(got) == len(rows) + 4 and len(set(expected.values())) < len(texts) - 20
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], expected[r.doc_id])


def test_crowds_are_linked_without_all_their_pairs(spark):
    rng, prints = random.Random(6), {}
    for crowd in range(4):  # fingerprints around one centre, some of them linked only through others
        centre = rng.getrandbits(64)
        for _ in range(120):
            value = centre
            for _ in range(rng.randint(0, 4)):
                value ^= 1 << rng.randrange(64)
            if value not in prints.values():
                prints[len(prints)] = value
    rows = spark.createDataFrame([(i, p - 2**64 if p >> 63 else p) for i, p in prints.items()], "id bigint, fingerprint bigint")
    expected = components(prints)
    for crowd in (1, 32, 1000):
        links = simhash.close_pairs(rows, crowd).collect()
        assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in links)
        component = {r.id: r.component_id for r in simhash.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
        assert {i: component.get(i, i) for i in prints} == expected


def test_empty_table(spark):
    assert simhash.similar_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
