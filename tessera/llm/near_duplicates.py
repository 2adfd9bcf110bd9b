"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate edges.

Each document's word shingles are hashed once; the hash range is cut into bins and
the smallest hash of each bin forms the signature, so one hash function serves all
positions.  Empty bins borrow from a bin drawn for them at random ("optimal
densification"), or draw one of the shingles if a short text fills none of those
bins; both keep the chance of agreement equal to the similarity.
Documents that agree on a whole band of the signature share a bucket.  In a bucket
the most typical document is the centre of a star: it is compared with the others, so
the number of pairs grows with the bucket and not with its square.  Documents of
buckets that a star leaves apart are then searched for further links by their rarest
shingles, which misses none.  Every candidate is confirmed on its full shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bloom import BloomFilter
from tessera.llm.common import WordCodes, map_rows, read_documents, stored, text_bytes
from tessera.llm.components import connected_components

BANDS, ROWS = 32, 8
FILTER_BITS = 1 << 24
_MIX, _MIX2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX2
    x = (x ^ (x >> np.uint64(27))) * _MIX
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: list[bytes], size: int, codes: WordCodes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    n = len(word) - size + 1
    hashes = np.full(n, size, np.uint64)
    for j in range(size):
        hashes = _mixed(hashes * _MIX + word[j : n + j])
    return np.unique(hashes)


def borrowing_order(bins: int, tries: int = 64) -> np.ndarray:
    """For each bin the bins it borrows from, in turn, when it is empty; the same for all documents."""
    return np.random.default_rng(7).integers(0, bins, (bins, tries))


def signature(hashes: np.ndarray, bins: int, order: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of the hash range; empty bins borrow, or draw a shingle of their own."""
    starts = np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)
    at = np.searchsorted(hashes, starts)
    filled = np.diff(np.append(at, len(hashes))) > 0
    empty = np.flatnonzero(~filled)
    found = filled[order[empty]]
    hit = found.any(1)
    source = np.arange(bins)
    source[empty[hit]] = order[empty[hit], found[hit].argmax(1)]
    alone = empty[~hit]
    at[alone] = 0
    minima = hashes[at[source]]
    if len(alone):
        # The smallest hash of bin and shingle: texts that share the shingle it picks agree.
        minima[alone] = hashes[_mixed(hashes ^ _mixed(starts[alone, None] + _MIX)).argmin(1)]
    return minima


def document_signatures(docs: DataFrame, shingle_words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, n_shingles, digest, bands)``: set size, digest of the whole set and one hash per band."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        codes, order = WordCodes(), borrowing_order(bands * rows)
        weights = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
        for doc_id, text in values:
            hashes = shingle_hashes(text_bytes(text).lower().split(), shingle_words, codes)
            if not len(hashes):
                yield doc_id, 0, None, []
                continue
            minima = signature(hashes, bands * rows, order).reshape(bands, rows)
            keys = _mixed((_mixed(minima) * weights).sum(1, dtype=np.uint64))
            yield doc_id, len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), keys.view(np.int64).tolist()

    return map_rows(_texts(docs), run, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, hashes)``: the full shingle set of each document."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        codes = WordCodes()
        for doc_id, text in values:
            yield doc_id, shingle_hashes(text_bytes(text).lower().split(), shingle_words, codes).view(np.int64)

    return map_rows(_texts(docs), run, "id bigint, hashes array<bigint>", 200)


def bucket_members(classes: DataFrame) -> DataFrame:
    """``(band, id, n, weight)`` for buckets of two or more; ``weight`` is high for typical documents.

    A document whose bands are shared by many others carries few changes of its
    own, so it is close to the most documents of its buckets.
    """
    rows = classes.select("id", "n", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(rows.join(shared, "band"), "buckets")
    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    return stored(members.select("band", "id", "n").join(weights, "id"), "members")


def _similar(common, a, b, percent: int):
    """Whether ``common`` shared shingles are enough for sets of ``a`` and ``b`` shingles."""
    return common * 100 >= (a + b - common) * percent


def star_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of each bucket's most typical document with the others, if their sizes allow a link."""
    centres = members.groupBy("band").agg(F.max(F.struct("weight", "id", "n")).alias("centre"))
    possible = _similar(F.least("n", "centre.n"), F.col("n"), F.col("centre.n"), percent)
    pairs = members.join(centres, "band").where((F.col("id") != F.col("centre.id")) & possible)
    return pairs.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def rare_shingle_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Every pair ``(a, b)`` of different components in ``sets(id, component_id, hashes)`` that may be linked.

    With the shingles of all sets in one order, rarest first, linked sets share a
    shingle near their beginnings: what lies before the first common one is lost to
    the intersection.  Its places and the set sizes bound the similarity, and pairs
    below the threshold are not made.  For each shingle the largest component meets
    only the others, never itself.
    """
    shingles = sets.select("id", "component_id", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    shared = shingles.groupBy("hash").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = shingles.join(shared, "hash").groupBy("id", "component_id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "hash"))).alias("shared"))
    places = ordered.select("id", "component_id", "n", (F.col("n") - F.size("shared")).alias("alone"), F.posexplode("shared"))
    first = places.select("id", "component_id", "n", (F.col("n") - F.col("alone") - F.col("pos")).alias("left"), F.col("col.hash").alias("hash"))
    first = stored(first.where((F.col("n") - F.col("left")) * 100 <= F.col("n") * (100 - percent)), "beginnings")
    # Stored, so that Spark can split the joins of a very common shingle.
    largest = stored(
        first.groupBy("hash", "component_id").agg(F.count("*").alias("size"))
        .groupBy("hash").agg(F.max(F.struct("size", "component_id")).alias("most"), F.count("*").alias("components")).where("components > 1"),
        "largest",
    )
    others = stored(first.join(largest, "hash").where("component_id <> most.component_id").drop("most", "components"), "others")
    a, b = others.alias("a"), first.alias("b")
    common = F.least("a.left", "b.left")
    possible = _similar(common, F.col("a.n"), F.col("b.n"), percent) & (F.col("a.component_id") != F.col("b.component_id"))
    pairs = a.join(b, (F.col("a.hash") == F.col("b.hash")) & possible)
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` with ``100 * |A & B| >= percent * |A | B|``."""
    a, b = (sets.select(F.col("id").alias(x), F.col("hashes").alias(f"{x}_set")) for x in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.join(a, "a").join(b, "b").where(_similar(common, F.size("a_set"), F.size("b_set"), percent)).select("a", "b")


def linked_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(id, component_id)`` of the documents linked with another of their bucket."""
    links = stored(confirmed_links(star_pairs(members, percent), sets, percent), "star_links")
    component = stored(connected_components(links), "components")
    named = members.join(component, "id", "left").select("band", "id", F.coalesce("component_id", "id").alias("component_id"))
    # Buckets of three or more that their star left in several components hold documents never compared.
    apart = named.groupBy("band").agg(F.count("*").alias("size"), F.min("component_id").alias("lo"), F.max("component_id").alias("hi"))
    rest = named.join(apart.where("lo < hi and size > 2").select("band"), "band").select("id", "component_id").distinct()
    waiting = stored(sets.join(rest, "id"), "waiting")
    more = stored(confirmed_links(rare_shingle_pairs(waiting, percent), waiting, percent), "further_links")
    return component if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more over word shingles.

    Takes ``doc_id`` and ``text`` (further columns are ignored) and returns doc_id,
    n_shingles, component_id (smallest linked doc_id) and kept (true for that
    document).  Words are split at ASCII blanks and A-Z is lower-cased.  A text
    without words, or null, has no shingle and is linked with nothing; rows that
    repeat a doc_id get the same answer each.  A null doc_id gets a null component
    and is kept.
    """
    signed = stored(document_signatures(docs, shingle_words), "signatures")
    # Equal sets are linked at once; each distinct set goes on as its smallest document.
    same = signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
    same = same.agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("m"))
    classes = stored(same.select("digest", F.col("m.doc_id").alias("id"), F.col("m.n_shingles").alias("n"), "m.bands"), "classes")
    members = bucket_members(classes)
    ids = stored(members.select("id").distinct(), "candidates")
    # Few documents share a bucket.  A filter of fixed size finds them at the scan, so that their sets are shuffled and not all texts.
    near = BloomFilter(ids.select(F.col("id").alias("key")), FILTER_BITS)
    candidates = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where(near.passes(F.col("doc_id")))
    sets = stored(shingle_sets(candidates, shingle_words).join(ids, "id", "left_semi").dropDuplicates(["id"]), "sets")
    component = linked_components(members, sets, percent)
    named = classes.select("digest", "id").join(component, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85 % of their three-word shingles, grouped."""
    return near_duplicates(read_documents(spark, folder), shingle_words=3, percent=85)
