"""Near-duplicate documents by SimHash fingerprints, found through the blocks that close ones share.

Each bit of a fingerprint is the majority of that bit over the hashes of a text's word
shingles, so similar texts differ in few bits.  Cut into five blocks, two fingerprints
that differ in two bits agree on three blocks at least, so joining on every choice of
three blocks meets all close pairs; the distance is then verified.

Many near copies of one text crowd into the same blocks, where pairs would grow with
the square of the crowd.  Fingerprints of crowded blocks meet at their neighbours
instead: two that differ in two bits have a common neighbour one bit away from both,
and all that share a neighbour are close, so each needs one link only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import map_rows, read_documents, stored
from tessera.llm.components import connected_components

DISTANCE = 2
#: Bits of the five blocks.
BLOCKS = (13, 13, 13, 13, 12)
#: Fingerprints in a block choice that are compared pair by pair.
CROWD = 32
_SHINGLES = 1 << 16  # hashed at once
_LOWER = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def normal_words(data: bytes) -> np.ndarray:
    """The bytes of a text in lower case (A-Z), with one space between words and none at the ends."""
    raw = np.frombuffer(b" " + data.translate(_LOWER), np.uint8)
    blank = raw == 32
    kept = raw[1:][~(blank[1:] & blank[:-1])]
    return kept[:-1] if len(kept) and kept[-1] == 32 else kept


def fingerprint(data: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text, as a signed integer; 0 without words."""
    words = normal_words(data)
    if not len(words):
        return 0
    text = words.tobytes()
    spaces = np.flatnonzero(words == 32)
    size = min(shingle_words, len(spaces) + 1)
    starts = np.append(0, spaces + 1)[: len(spaces) + 2 - size]
    ends = np.append(spaces, len(words))[size - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _SHINGLES):
        places = zip(starts[at : at + _SHINGLES].tolist(), ends[at : at + _SHINGLES].tolist())
        hashes = np.array([digest(text[a:b], 42) for a, b in places], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<i8")[0])


def document_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            yield doc_id, fingerprint(text or b"", shingle_words)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    return map_rows(texts, run, "doc_id bigint, fingerprint bigint")


def block_choices() -> list[tuple[int, int]]:
    """``(number, mask)`` of each choice of three of the five blocks."""
    ends = list(itertools.accumulate(BLOCKS, initial=0))
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(ends)]
    masks = [sum(chosen) for chosen in itertools.combinations(blocks, len(BLOCKS) - DISTANCE)]
    return [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(masks)]


def _close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= DISTANCE


def close_pairs(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs ``(a, b)`` of ids that link all fingerprints at two or fewer differing bits.

    ``prints`` has ``id`` and ``fingerprint``, each once.  Of a crowd not every close
    pair is returned, but each is connected through others that are.
    """
    parts = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in block_choices()))
    rows = prints.select("id", "fingerprint", F.explode(parts).alias("block"))
    sizes = rows.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    # Stored, so that Spark can split the join of a crowded block.
    shared = stored(rows.join(stored(sizes, "block-sizes"), "block"), "blocks")

    few = shared.where(F.col("size") <= crowd)
    left, right = few.select("block", F.col("id").alias("a"), F.col("fingerprint").alias("x")), few.select("block", F.col("id").alias("b"), F.col("fingerprint").alias("y"))
    pairs = left.join(right, "block").where((F.col("a") < F.col("b")) & _close("x", "y")).select("a", "b")

    crowded = shared.where(F.col("size") > crowd).select("id", "fingerprint").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    near = crowded.select("id", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("neighbour"))
    centres = near.groupBy("neighbour").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").select("neighbour", "a")
    stars = near.join(stored(centres, "centres"), "neighbour").where("id <> a").select("a", F.col("id").alias("b"))
    return pairs.union(stars).distinct()


def similar_fingerprints(docs: DataFrame, shingle_words: int = 3, crowd: int = CROWD) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in two bits or fewer.

    Takes ``doc_id`` and ``text`` (further columns are ignored) and returns doc_id,
    fingerprint (signed 64-bit) and component_id, the smallest doc_id that links reach.
    Words are split at ASCII blanks and A-Z is lower-cased; shingles count as often as
    they occur, and a text with fewer words is one shingle.  A null text or one without
    words has the fingerprint 0 and is linked like any other.  Repeated rows get equal
    answers; a null doc_id gets a null component.
    """
    signed = stored(document_fingerprints(docs, shingle_words), "fingerprints")
    # Equal fingerprints are linked at once; each goes on as its smallest document.
    prints = stored(signed.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    component = connected_components(close_pairs(prints, crowd))
    named = stored(prints.join(component, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id")), "named-fingerprints")
    joined = signed.join(named, "fingerprint", "left")
    return joined.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return similar_fingerprints(read_documents(spark, folder)).select("doc_id", digits.alias("fingerprint"), "component_id")
