"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    chunk_dedup, mixing, near_duplicates, nearest, packing, quality_rules, repeated_strings, resampling, toxicity, url_filter,
)
from tessera.llm.common import WordCodes

SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint, words string, length int, parts string, turn int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def table(spark, texts, sources=("a", None, "b")):
    """Documents with further columns whose names operators use inside."""
    rows = [(i, t, ("en", None)[i % 2], sources[i % len(sources)], 0, "x", 1, "y", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(25, 120))) for _ in range(40)]
    passage = " ".join(rng.choices(words, k=60))
    near = [made[0].split() for _ in range(6)]
    for i, copy in enumerate(near):
        copy[5 + i] = "other"
    return [
        None, "", " \n\t", "word", *made, made[3], made[3], *map(" ".join, near),
        f"{made[5]} {passage} {made[6][:50]}", f"{made[7]}\n{passage}", "a" * 300, "line one here\n" * 40, " ".join(made) * 3,
    ]


@pytest.mark.parametrize("run", [
    lambda d: packing.pack_documents(d, TOKENIZER), quality_rules.filter_by_quality, repeated_strings.remove_repeated_strings,
    lambda d: toxicity.toxicity_scores(d, {}), mixing.mix_sizes, mixing.mix_documents, lambda d: resampling.resample(d, d, 0.5),
    chunk_dedup.remove_repeated_passages, near_duplicates.near_duplicates,
])
def test_empty_table(spark, run):
    assert run(table(spark, [])).count() == 0


def test_packing_places_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = collections.defaultdict(list)
    rows = packing.pack_documents(table(spark, texts), TOKENIZER, max_tokens=256).collect()
    for r in rows:
        got[r.sequence_id].append((r.offset, r.length))
    for places in got.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    sizes = collections.Counter()
    for r in rows:
        sizes[r.doc_id] += r.length
    assert sizes == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    free: list[int] = []  # first fit, longest piece first
    for length in sorted((r.length for r in rows), reverse=True):
        i = next((i for i, room in enumerate(free) if room >= length), len(free))
        free[i : i + 1] = [(free[i] if i < len(free) else 256) - length]
    assert len(got) <= len(free)


def test_fullest_combination():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        sums = {0}
        for x in lengths:
            sums |= {s + x for s in sums}
        chosen = packing.fullest(collections.Counter(lengths), 50)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 50)
        assert not collections.Counter(chosen) - collections.Counter(lengths)


def test_near_duplicates_match_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = component[i], component[j]
                component = [min(a, b) if c in (a, b) else c for c in component]
    rows = near_duplicates.near_duplicates(table(spark, texts), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)
    }


def test_links_that_no_centre_shares_are_found(spark):
    rng = random.Random(6)
    common, sets = set(range(70)), {}
    for family in range(25):  # all share 70 of about 100 shingles; only members of a family are linked
        own = set(rng.sample(range(1000, 9000), 30))
        for i in range(3):
            sets[family * 3 + i] = common | set(sorted(own)[i * rng.randint(1, 4) :]) | {10_000 + family * 3 + i}
    members = spark.createDataFrame([(1, i, len(s), 1) for i, s in sets.items()], "band bigint, id bigint, n bigint, weight bigint")
    hashes = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "id bigint, hashes array<bigint>")
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = component[i], component[j]
                component = {k: min(a, b) if c in (a, b) else c for k, c in component.items()}
    got = {r.id: r.component_id for r in near_duplicates.linked_components(members, hashes, 85).collect()}
    assert len(set(component.values())) < 75 and {i: got.get(i, i) for i in sets} == component


def test_short_texts_with_one_added_word_are_linked(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(500)]
    rows = near_duplicates.near_duplicates(table(spark, texts + [f"{t} more" for t in texts])).collect()
    # 4 of 5 shingles are shared; no band agrees in about 0.3 % of such pairs.
    assert sum(r.component_id == r.doc_id - 500 for r in rows if r.doc_id >= 500) >= 495


def without_repeated_strings(texts):
    """What is left of each text by comparing every string of 100 bytes with all before it."""
    seen, left = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        cut = bytearray(len(data))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                cut[p : p + 100] = b"\1" * 100
            seen.add(window)
        left[i] = bytes(b for b, c in zip(data, cut) if not c)
    return left


def test_repeated_strings_match_brute_force(spark, texts):
    rows = repeated_strings.remove_repeated_strings(table(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == without_repeated_strings(texts)


def test_repeated_strings_of_texts_longer_than_a_piece(spark):
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefgh ", k=repeated_strings.PIECE + 30_000))
    edge = repeated_strings.PIECE
    moved = "moved" + "".join(long[i : i + 997] + "-" for i in range(0, len(long), 997))
    texts = [long, moved, long[edge - 150 : edge + 150], long[edge - 60 : edge + 39], long[edge - 60 : edge + 40]]
    rows = repeated_strings.remove_repeated_strings(table(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == without_repeated_strings(texts)


def test_rows_given_twice_keep_their_strings(spark):
    docs = table(spark, ["x" + "".join(map(str, range(200))), None])
    rows = repeated_strings.remove_repeated_strings(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.kept)) for r in rows) == [(0, 491, 491)] * 2 + [(1, 0, 0)] * 2


def test_passages_go_but_first_and_short_repeats_stay(spark, texts):
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in chunk_dedup.remove_repeated_passages(docs).collect()}
    assert rows[0].text is None and rows[4].text == texts[4]
    assert rows[44].text == "" and rows[45].text == ""  # exact copies of an earlier text
    assert 200 < rows[53].n_removed < len(texts[53].encode())
    assert rows[4].words == "x" and len(rows) == len(texts)


def test_every_passage_of_over_fifty_words_goes(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(5000)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passages = [some(rng.randint(51, 60)) for _ in range(400)]
    rows = chunk_dedup.remove_repeated_passages(table(spark, [f"{some(30)} {p} {some(30)}" for p in passages * 2])).collect()
    left = [len(passages[r.doc_id - 400].encode()) - r.n_removed for r in rows if r.doc_id >= 400]
    assert len(left) == 400 and max(left) <= 2 * chunk_dedup.CHUNK_BYTES + 16
    assert not any(r.n_removed for r in rows if r.doc_id < 400)


def test_chunks_are_short_and_end_between_characters():
    text = "".join(random.Random(2).choices("ab éß\n漢😀", k=5000))
    ends = chunk_dedup.chunk_ends(text.encode())
    assert ends[-1] == len(text.encode()) and 0 < np.diff(ends, prepend=0).min() and np.diff(ends, prepend=0).max() <= chunk_dedup.CHUNK_BYTES
    assert "".join(text.encode()[a:b].decode() for a, b in zip([0, *ends], ends)) == text
    assert len(chunk_dedup.chunk_ends(b"-" * 5000)) < 20


def test_mix_reaches_targets_and_reruns_agree(spark, texts):
    docs = table(spark, texts * 3)
    rows = mixing.mix_sizes(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_sizes(docs).collect())
    total = sum(len((t or "").split()) for t in texts * 3)
    assert sum(r.size for r in rows) == total and all(r.taken <= 2 * r.size for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert abs(sum(t for _, t in taken) - 1.5 * total) < 1
    assert all(abs(n - target) <= 1.5 * mixing.BLOCK_WORDS and target <= 2 * size for (size, target), n in taken.items())
    mixed = mixing.mix_documents(docs).groupBy("doc_id").agg(F.sum(mixing.word_count("text")).alias("n")).collect()
    assert {r.doc_id: r.n for r in mixed} == {r.doc_id: r.taken for r in rows if r.taken}


@pytest.mark.parametrize("mix", [mixing.mix_sizes, mixing.mix_documents])
def test_blocks_of_the_mix_are_never_broadcast(spark, texts, mix):
    mixed = mix(table(spark, texts))
    mixed.collect()
    final = mixed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin [number" in final, final


def test_small_sources_come_near_their_target(spark):
    texts = ["one two three four five", *["word " * 400] * 30]
    rows = mixing.mix_sizes(table(spark, texts, ("small", *["large"] * 30))).collect()
    small = next(r for r in rows if r.size == 5)
    assert small.target > 3 and abs(small.taken - small.target) <= 0.5


def test_shards_draw_sources_in_proportion(spark):
    sizes = [(str(i), n, i, t, 128) for i, (n, t) in enumerate([(900_000, 1.5e6), (600_000, 5e5), (128_000, 2e5)])]
    targets = spark.createDataFrame(sizes, "source string, source_size bigint, number int, target double, block_words int")
    blocks = mixing.mixed_blocks(targets, shard_blocks=1000)
    counts = collections.defaultdict(dict)
    for r in blocks.groupBy("shard", "number").count().collect():
        counts[r.shard][r.number] = r["count"]
    total = sum(sum(c.values()) for c in counts.values())
    full = [c for c in counts.values() if sum(c.values()) == 1000]
    assert len(full) == total // 1000 and blocks.select("shard", "slot").distinct().count() == total
    for number, target in enumerate((1.5e6, 5e5, 2e5)):
        share = target / 2.2e6
        drawn = [c.get(number, 0) for c in full]
        assert all(abs(n - 1000 * share) < 5 * (1000 * share * (1 - share)) ** 0.5 for n in drawn) and len(set(drawn)) > 3


def test_permutation(spark):
    for n in (1, 2, 7, 1000):
        rows = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("x")).collect()
        assert sorted(r.x for r in rows) == list(range(n))


def test_quality_counts(spark, texts):
    for r in quality_rules.filter_by_quality(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, covered = collections.Counter(windows), set()
        for i, window in enumerate(windows):
            if often[window] > 1:
                covered.update(range(i, i + 8))
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_quality_limits_follow_the_spread_of_a_group(spark):
    def text(mean):  # 100 different words of that mean length
        return " ".join(f"{k:0{int(mean) + (k < round(mean % 1 * 100))}d}" for k in range(100))

    narrow, wide = [5 + i / 100 for i in range(20)] + [6.5], [4 + i * 0.15 for i in range(20)] + [8.5]
    rows = quality_rules.filter_by_quality(table(spark, [text(m) for pair in zip(narrow, wide) for m in pair], ("a", "b"))).collect()
    assert [r.doc_id for r in rows if not r.kept] == [40]


def test_url_rules_and_cascade(spark):
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.Example.COM/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"), "http://casino-win.org/a#b": ("casino-win.org", "/a", None, "block"),
        "http://x.net?u=://y": ("x.net", "", None, "allow"), "http://notcom/": ("notcom", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    rows = url_filter.filter_urls(pages, F.col("key").contains("casino")).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == dict(enumerate(urls.values()))
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    split = url_filter.filter_urls(pages.union(spark.createDataFrame([(i + 9, f"http://casino{i}.org/") for i in range(20)], pages.schema)), F.col("key").contains("casino"), max_keys=4)
    assert {r.page_id: r.verdict for r in split.collect() if r.page_id < 9} == {i: v[3] for i, v in enumerate(urls.values())} and split.where("verdict = 'block'").count() == 22
    cascade = url_filter.BloomCascade(keys)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0


def test_toxicity_learns_held_out_documents(spark, texts):
    rng = random.Random(3)
    words = " ".join(t for t in texts if t).split()
    made = [" ".join(rng.choices(words, k=40) + ["nastyword"] * (i % 2)) for i in range(400)]  # made-up toxic texts
    docs = table(spark, made)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id bigint, label int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300, 400))


def test_toxic_rows_go_in_one_pass(spark, texts):
    docs = table(spark, [*texts, "nasty nasty words"])  # made-up toxic text
    assert sorted(toxicity.without_toxic(docs, {}).collect(), key=str) == sorted(docs.collect(), key=str)
    assert {r.score for r in toxicity.toxicity_scores(docs, toxicity.train(docs, spark.createDataFrame([], "doc_id bigint, label int"))).collect()} == {0.0}
    bucket = {int(b): 9.0 for b in toxicity.features("nasty", toxicity.WordCodes())} | {1 << toxicity.BUCKET_BITS: -3.0}
    kept = toxicity.without_toxic(docs, bucket)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == set(range(len(texts)))


def test_resampling_prefers_the_target(spark, texts):
    good, bad = [t for t in texts if t and len(t) > 60][:30], ["zz ## qq !! " * 20 + str(i) for i in range(30)]
    docs = table(spark, good + bad + [None])
    picked = {r.doc_id for r in resampling.resample(docs, docs.where("doc_id < 30"), 0.5).collect()}
    assert len(picked & set(range(30))) >= 28 and len(picked) == round(0.5 * 61)
    values = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 1e9]], "x double")
    assert [resampling.kth_largest(values, "x", k) for k in (1, 2, 3, 4, 5)] == [1e9, 3, 2, 2, 1]


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16))
    vectors[10:20] = vectors[10]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(df, df.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 300, 10):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        assert got[q] == np.lexsort((np.arange(300), -score))[:5].tolist()
    assert len(got) == 30


@pytest.mark.parametrize("size", [1.0, 1e200, 1e-200])
def test_nearest_finds_neighbours_in_all_blocks(spark, monkeypatch, size):
    monkeypatch.setattr(nearest, "BLOCK", 60)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    vectors = np.random.default_rng(6).normal(size=(400, 12))
    df = spark.createDataFrame([(i, (v * size).tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with large tables, blocks lie in many partitions
    try:
        got = {(r.query_id, r["rank"]): r.vec_id for r in nearest.nearest_neighbours(df, df.where("vec_id % 10 = 0")).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T - 3 * np.eye(400)
    assert got == {(q, i): n for q in range(0, 400, 10) for i, n in enumerate(np.argsort(-near[q])[:5].tolist(), 1)}


def test_word_ids_are_those_of_the_tokenizer_with_few_words_encoded(monkeypatch):
    import tokenizers

    real, encoded = tokenizers.Tokenizer.from_file(TOKENIZER), []

    class Counting:
        model = real.model
        from_file = classmethod(lambda cls, path: cls())

        def encode(self, word, **options):
            encoded.append(word)
            return real.encode(word, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Counting)
    codes = packing.word_ids.__wrapped__(TOKENIZER)
    rng = random.Random(4)
    plain = [w + mark for w in ("Straße", "straße", "élan", "ÉLAN", "word") for mark in ("", ",", ".", "!?", ").")]
    # Made-up words of letters that change when lower-cased or composed, digits, marks and a special token.
    odd = ["".join(rng.choices([*"aBé'.,;#$İΣςßǅſK9\u0301\u00a0_", "<|endoftext|>"], k=rng.randint(1, 6))) for _ in range(5000)]
    for word in [*plain, *odd]:
        assert np.frombuffer(codes[word], "<u4").tolist() == real.encode(word, add_special_tokens=False).ids, word
        if word is plain[-1]:
            assert sorted(encoded) == ["!?", ").", ",", "."]


def test_word_codes_keep_a_bounded_number_of_words():
    codes = WordCodes()
    for i in range(350_000):
        codes[b"%d" % i]
    assert len(codes) + len(codes.older) <= 200_000
    assert codes[b"7"] == WordCodes()[b"7"]
