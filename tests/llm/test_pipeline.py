"""All stages of the corpus pipeline over small rows with nulls, repeats and further columns."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_all_stages_run_on_odd_rows(spark, scratch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(900)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    passage = some(80)
    clean = [some(60) for _ in range(60)]
    texts = [None, "", *clean, clean[0], clean[0] + " more", *(f"{some(40)} {passage} {some(40)}" for _ in range(5)), *(some(30) + " nastyword" * 3 for _ in range(40))]  # made-up toxic texts
    rows = [(i, t, ("en", None)[i % 2], ("a", None, "b")[i % 3], len(t or ""), "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id bigint, text string, lang string, source string, n_chars bigint, parts string, component_id int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int("nastyword" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")

    left, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        left = corpus_pipeline.stored(stage(spark, left, scratch), name)
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
        if name != "packing":
            assert left.columns == docs.columns
    toxic = {i for i, t in labels if t}
    assert kept[0] == set(range(len(texts))) - toxic
    assert kept[0] - kept[1] == {62, 63}  # copies of the first clean text
    assert kept[2] == kept[1] and kept[3] <= kept[2] and kept[4] == kept[3]
    assert sum(passage in (r.text or "") for r in spark.read.parquet(f"{scratch}/documents.parquet").collect()) == 5
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() == left.count()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, pieces = {}, {}
    for r in packed.collect():  # read as stored
        sequence = sequences.setdefault(r.sequence_id, [])
        assert len(sequence) == r.offset and len(r.ids) == 4 * r.length
        sequence += np.frombuffer(r.ids, "<u4").tolist()
        pieces.setdefault(r.doc_id, []).append(sequence[r.offset :])
    assert max(map(len, sequences.values())) <= 4096
    whole = next(i for i in sorted(pieces) if texts[i] and tokenizer.encode(texts[i], add_special_tokens=False).ids + [1] in pieces[i])
    assert whole in kept[4]
