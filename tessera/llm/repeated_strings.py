"""Exact removal of repeated byte strings, by prefix doubling over sampled positions.

A name stands for the string of a given length at a position; the names of two
halves give the name of the whole, so lengths double from single bytes up to the
threshold.  Ranking every byte of a corpus at every length would move it many times
over, so positions compete only where they can win: each window is ranked by the
position in it with the smallest name, and Spark ranks those at growing lengths.  At
37 bytes, positions whose string is unique drop out.  Of those that agree in all that
their windows cover, the first stands for the others, which are repeats.  What
is left is ranked by the 69 bytes that half of a position's windows share, and only
where these occur again is every window ranked at its full 100 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bloom import BloomFilter
from tessera.llm.common import map_arrays, map_rows, read_documents, stored, text_bytes

WINDOW = 100
#: A window's position is chosen among its first CHOICE places by the names of SEED bytes.
SEED, CHOICE = 8, 64
HALF = CHOICE // 2
#: Bytes that all windows of a position share, and those that its nearer or farther half shares.
CORE, HALF_CORE = WINDOW - CHOICE + 1, WINDOW - HALF + 1
#: Windows of a text that are named at a time.
PIECE = 1 << 18
#: Sizes of the filters that find repeated names, and documents with repeats, at the scan.
NAME_BITS, DOCUMENT_BITS = 1 << 26, 1 << 24
#: A range of windows as one number: its start, the distance to its position and its further windows, 7 bits each.
BACK, START = 1 << 7, 1 << 14
#: In place of the further windows: a single window, ranked by itself.
SINGLE = 127
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def joined_names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Name of a string from the names of two parts that cover it."""
    x = (first ^ (first >> np.uint64(29))) * _A + second
    return (x ^ (x >> np.uint64(32))) * _B


class Names:
    """Names of the strings of a text, by length; lengths double from one byte."""

    def __init__(self, data: bytes, longest: int = WINDOW):
        names = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * _A
        self.doubled = {1: names}
        length = 1
        while 2 * length <= min(longest, len(data)):
            names = joined_names(names[:-length], names[length:])
            length *= 2
            self.doubled[length] = names

    def of(self, length: int, places: np.ndarray) -> np.ndarray:
        """Names of the strings of ``length`` bytes at ``places``."""
        half = 1 << (length.bit_length() - 1)
        names = self.doubled[half]
        return joined_names(names[places], names[places + (length - half)]) if length > half else names[places]


def pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Overlapping parts of a text with their offsets; every window lies in exactly one."""
    for offset in range(0, len(data) - WINDOW + 1, PIECE):
        yield offset, data[offset : offset + PIECE + WINDOW - 1]


def chosen_positions(seeds: np.ndarray, windows: int) -> np.ndarray:
    """For each window the position, among its first CHOICE, with the smallest name; the first of equals."""
    best = (seeds & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while width < CHOICE:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    return (best[:windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _window_ranges(names: Names, windows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen positions, and the first and last window of each."""
    chosen = chosen_positions(names.doubled[SEED], windows)
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    return chosen[first], first, np.append(first[1:], windows) - 1


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def core_names(docs: DataFrame) -> DataFrame:
    """``key``: the name of the CORE bytes at each chosen position."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for _, text in values:
            for _, data in pieces(text_bytes(text)):
                names = Names(data, CORE)
                at, _, _ = _window_ranges(names, len(data) - WINDOW + 1)
                yield (names.of(CORE, at).view(np.int64),)

    return map_arrays(_texts(docs).where("doc_id is not null"), run, "key bigint")


def sampled_positions(docs: DataFrame) -> DataFrame:
    """``(doc_id, range, key, around, near, far)``: each chosen position with the windows that chose it.

    ``key`` names its CORE bytes, ``around`` all that its windows cover, and ``near``
    and ``far`` the HALF_CORE bytes that its windows up to HALF places before it, and
    those farther off, share; null without such windows.
    """

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            for offset, data in pieces(text_bytes(text)):
                names = Names(data)
                at, first, last = _window_ranges(names, len(data) - WINDOW + 1)
                back, more = at - first, last - first
                around = joined_names(names.of(WINDOW, first), names.of(WINDOW, last))
                around = joined_names(around, (back * BACK + more).astype(np.uint64)).view(np.int64)
                key = names.of(CORE, at).view(np.int64)
                near = names.of(HALF_CORE, np.where(back - more < HALF, at, 0)).view(np.int64)
                far = names.of(HALF_CORE, np.where(back >= HALF, at - HALF, 0)).view(np.int64)
                yield np.full(len(at), doc_id), (first + offset) * START + back * BACK + more, key, around, near, far

    schema = "doc_id bigint, range bigint, key bigint, around bigint, near bigint, far bigint"
    found = map_arrays(_texts(docs).where("doc_id is not null"), run, schema)
    back, more = F.shiftright("range", 7) % BACK, F.col("range") % BACK
    return found.withColumns({"near": F.when(back - more < HALF, F.col("near")), "far": F.when(back >= HALF, F.col("far"))})


def window_names(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(doc_id, range, name)`` of every window in the half ranges ``wanted(doc_id, range, is_far)``."""

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, near, far in values:
            places = np.unique(np.concatenate([half_windows(near, False), half_windows(far, True)]))
            for offset, data in pieces(text_bytes(text)):
                at = places[(places >= offset) & (places < offset + len(data) - WINDOW + 1)]
                if len(at):
                    name = Names(data).of(WINDOW, at - offset).view(np.int64)
                    yield np.full(len(at), doc_id), at * START + SINGLE, name

    halves = (F.collect_list(F.when(F.col("is_far") == far, F.col("range"))).alias(f"far_{far}") for far in (False, True))
    ranges = stored(wanted.groupBy("doc_id").agg(*halves), "doubtful")
    some = BloomFilter(ranges.select(F.col("doc_id").alias("key")), DOCUMENT_BITS)
    texts = _texts(docs).where(some.passes(F.col("doc_id")))
    return map_arrays(texts.join(ranges, "doc_id"), run, "doc_id bigint, range bigint, name bigint")


def half_windows(ranges: list[int], far: bool) -> np.ndarray:
    """Starts of the windows of ``ranges`` that lie HALF places and more before their position, or of the others."""
    coded = np.array(ranges, np.int64)
    start, back, more = coded // START, coded // BACK % BACK, coded % BACK
    first = np.zeros_like(back) if far else np.maximum(back - HALF + 1, 0)
    count = (np.minimum(more, back - HALF) if far else more) - first + 1
    return np.repeat(start + first - np.cumsum(count) + count, count) + np.arange(count.sum())


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(doc_id, ranges)``: per document the ranges of windows that also start earlier in the corpus."""
    place = F.struct("doc_id", "range")
    # Aggregates are stored before they are joined back, so that Spark can split the join of a very common string.
    again = stored(core_names(docs).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-names")
    positions = sampled_positions(docs).where(BloomFilter(again, NAME_BITS).passes(F.col("key")))
    positions = stored(positions.drop("key"), "positions")
    # All but the first position with the same surroundings are repeats; only first ones can still differ.
    first = positions.groupBy("around").agg(F.min(place).alias("place"), F.min("near").alias("near"), F.min("far").alias("far"))
    first = stored(first.select("place.*", "near", "far"), "first-positions")
    sides = F.array(*(F.struct(F.lit(far).alias("is_far"), F.col(c).alias("name")) for c, far in (("near", False), ("far", True))))
    halves = first.select("doc_id", "range", F.inline(sides)).where("name is not null")
    shared = stored(halves.groupBy("name", "is_far").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "shared-halves")
    windows = stored(window_names(docs, halves.join(shared, ["name", "is_far"])), "windows")
    earliest = windows.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(stored(earliest, "first-windows"), "name").where(place > F.col("first"))
    found = positions.select("doc_id", "range", F.lit(False).alias("is_first")).union(
        first.select("doc_id", "range", F.lit(True))).union(single.select("doc_id", "range", F.lit(False)))
    lists = (F.collect_list(F.when(F.col("is_first") == x, F.col("range"))) for x in (False, True))
    return found.groupBy("doc_id").agg(F.array_except(*lists).alias("ranges")).where(F.size("ranges") > 0)


def merged(ranges: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the windows of ``ranges`` cover."""
    coded = np.sort(np.array(ranges, np.int64))
    start, more = coded // START, coded % BACK
    end = np.maximum.accumulate(start + np.where(more == SINGLE, 0, more) + WINDOW)
    new = np.flatnonzero(start[1:] > end[:-1])
    return list(zip(start[np.append(0, new + 1)].tolist(), end[np.append(new, len(end) - 1)].tolist()))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut every byte that a string of WINDOW bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in the same
    text.  Returns doc_id, n_bytes, removed (start and end of each cut run) and kept,
    the remaining bytes.  A null text is empty; rows equal in doc_id and text count as
    one document, and otherwise ``doc_id`` must name one; rows without it are returned
    whole; further columns are ignored.  Texts are named in pieces, so that a very long
    one takes little more memory than its own size.
    """
    ranges = stored(repeated_windows(docs), "ranges")

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, found in values:
            data = text_bytes(text)
            runs, left, at = merged(found) if found else [], [], 0
            for start, end in runs:
                left.append(data[at:start])
                at = end
            yield doc_id, len(data), [{"start": a, "end": b} for a, b in runs], b"".join([*left, data[at:]])

    # Only texts that may have repeats are shuffled to meet them.
    some, texts = BloomFilter(ranges.select(F.col("doc_id").alias("key")), DOCUMENT_BITS), _texts(docs)
    cut = texts.where(some.passes(F.col("doc_id"))).join(ranges, "doc_id", "left")
    whole = texts.where(~some.passes(F.col("doc_id"))).withColumn("ranges", F.lit(None).cast("array<bigint>"))
    return map_rows(cut.union(whole), run, "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary", 200, text=3)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that came before."""
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeated_strings(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
