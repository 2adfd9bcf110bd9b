"""Removal of repeated passages by content-defined chunks.

A text is cut where the gear rolling hash of the last bytes is the smallest of a
short window, so the same passage is cut at the same places wherever it stands, an
insertion moves only the cuts around it, and no chunk is long.  Chunks are compared
by digest over the whole corpus; all but the first occurrence are repeats, and runs
of neighbouring repeats that are long enough are cut out of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import map_arrays, map_rows, read_documents, stored, text_bytes

#: A random 32-bit value per byte, the same on every machine.
GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
CHUNK_BYTES = 32
MIN_BYTES = 150


def digest(chunk: bytes) -> int:
    """64-bit digest as a signed integer."""
    return xxhash.xxh3_64_intdigest(chunk) - 2**63


def chunk_ends(data: bytes, longest: int = CHUNK_BYTES) -> np.ndarray:
    """Ends of the chunks of ``data``, at most ``longest`` bytes apart, never inside a character.

    The hash of a place sums the gear values of the 16 bytes up to it, each shifted
    by its distance; a chunk ends at the smallest hash of every ``longest`` places in
    a row.  So two occurrences of a passage differ in their cuts only within
    ``longest`` bytes of its end, and ``longest`` + 14 of its start.  Only a run of
    one repeated byte makes a longer chunk.
    """
    if not data:
        return np.empty(0, np.int64)
    raw = np.frombuffer(data, np.uint8)
    gear = GEAR[raw]
    for width in (1, 2, 4, 8):
        gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width * 2))
    never = np.uint64(2**64 - 1)
    # The place is kept in the low half, counted from the end, so that the last of equal hashes is the smallest.
    least = (gear[:-1].astype(np.uint64) << np.uint64(32)) | np.arange(len(raw) - 1, 0, -1, dtype=np.uint64)
    least[raw[1:] & 0xC0 == 0x80] = never
    least[1:][gear[1:-1] == gear[:-2]] = never
    width = 1
    while width < longest:
        step = min(width, longest - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    cut = len(raw) - (least[least != never] & np.uint64(2**32 - 1)).astype(np.int64)
    return np.append(cut[np.diff(cut, prepend=0) > 0], len(raw))


def document_chunks(docs: DataFrame, longest: int = CHUNK_BYTES) -> DataFrame:
    """``(doc_id, start, length, digest)`` of every chunk; ``start`` and ``length`` in UTF-8 bytes."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            data = text_bytes(text)
            ends = chunk_ends(data, longest)
            starts = np.append(0, ends)[:-1]
            digests = [digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield np.full(len(ends), doc_id), starts, ends - starts, np.array(digests, np.int64)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null")
    return map_arrays(texts, run, "doc_id bigint, start int, length int, digest bigint")


def repeated_chunks(chunks: DataFrame) -> DataFrame:
    """``(doc_id, chunks)``: per document the chunks that also stand earlier in the corpus."""
    # Aggregates are stored before they are joined back, so that Spark can split the join of a very common chunk.
    often = stored(chunks.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "common-chunks")
    shared = stored(chunks.join(often, "digest"), "shared-chunks")
    place = F.struct("doc_id", "start")
    first = stored(shared.groupBy("digest").agg(F.min(place).alias("first")), "first-chunks")
    repeats = shared.join(first, "digest").where(place > F.col("first"))
    return repeats.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length", "digest"))).alias("chunks"))


def repeated_spans(data: bytes, chunks: list[dict], min_bytes: int) -> list[tuple[int, int]]:
    """Runs of neighbouring repeated chunks of at least ``min_bytes``, as (start, end)."""
    spans: list[list[int]] = []
    for chunk in chunks:
        start, end = chunk["start"], chunk["start"] + chunk["length"]
        if digest(data[start:end]) != chunk["digest"]:
            continue  # of another row with the same doc_id
        if spans and spans[-1][1] == start:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    return [(a, b) for a, b in spans if b - a >= min_bytes]


def remove_repeated_passages(docs: DataFrame, longest: int = CHUNK_BYTES, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut passages out of ``docs`` that an earlier document, or the text itself, already holds.

    Needs ``doc_id`` and ``text``.  Returns the columns of ``docs`` with what is left
    of each text, and n_bytes, n_removed and n_spans, which replace columns of those
    names.  The occurrence with the smallest (doc_id, position) stays.  Repeats under
    ``min_bytes`` stay too: short phrases recur in clean text.  A repeat is measured and
    cut in whole chunks, so up to ``longest`` bytes of its end and ``longest`` + 14 of
    its start stay, and it goes for certain once it is that much longer than
    ``min_bytes``.  A null text stays null
    and counts as empty; rows with a null doc_id are returned whole; rows equal in
    doc_id and text count as one document.
    """
    # Cutting the texts twice is cheaper than storing all chunks.
    repeats = stored(repeated_chunks(document_chunks(docs, longest)), "repeats")
    counts = ["n_bytes", "n_removed", "n_spans"]
    kept = [c for c in docs.columns if c not in ("text", *counts)]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for text, found, *rest in values:
            data = text_bytes(text)
            spans = repeated_spans(data, found or [], min_bytes)
            left, at = [], 0
            for start, end in spans:
                left.append(data[at:start])
                at = end
            text = b"".join([*left, data[at:]]).decode("utf-8", "surrogatepass") if spans else text
            yield *rest, text, len(data), sum(b - a for a, b in spans), len(spans)

    found = repeats.select(F.col("doc_id").alias("_repeat_id"), F.col("chunks").alias("_chunks"))
    joined = docs.join(found, F.col("doc_id").cast("bigint") == F.col("_repeat_id"), "left")
    columns = [F.col("text").cast("string"), F.col("_chunks"), *(docs[c] for c in kept)]
    return map_rows(joined.select(*columns), run, f"{schema}, text string, n_bytes bigint, n_removed bigint, n_spans bigint", 500)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with repeated passages of 230 bytes (about 40 words) and more cut out, and most from 35 words."""
    return remove_repeated_passages(read_documents(spark, folder).select("doc_id", "text"))
