"""Packing of tokenised documents into fixed-length training sequences by minimum bin slack.

Sequences are planned on the histogram of piece lengths, which has at most
``max_tokens`` rows however large the corpus is.  For each sequence the longest
waiting piece is taken, and a subset-sum table kept as the bits of one integer
finds the combination of other waiting lengths that fills the rest best; the
combination is used as often as the histogram allows and is then removed.  Pieces
find their place by number: the n-th piece of a length takes the n-th place
planned for that length, so no piece is compared with another.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import WordCodes, map_rows, read_documents, stored

MAX_TOKENS = 4096
END_ID = 1
#: Words whose ids a worker keeps between tasks, twice as many at most.
CACHED_WORDS = 250_000
#: Pre-tokenizer pattern that keeps letters and marks apart, as in CLIP's tokenizer, and marks that never join others in it.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
MARKS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
#: The characters that stand for bytes in a byte-level vocabulary: bytes that print stand for themselves, the others follow from 256.
_UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_UNSEEN)}
PIECES = "block int, nth bigint, doc_id bigint, piece int, start bigint, length bigint"


@dataclass(frozen=True)
class Places:
    """Planned places as runs: places ``first``.. of a length lie in sequences ``sequence``.., ``copies`` in each."""

    length: np.ndarray
    first: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` piece of each length."""
        # Runs are sorted by (length, first); one search over both finds the run.
        run = np.empty(len(length), np.int64)
        for value in np.unique(length):
            rows = length == value
            lo, hi = np.searchsorted(self.length, [value, value + 1])
            run[rows] = lo + np.searchsorted(self.first[lo:hi], nth[rows], "right") - 1
        place = nth - self.first[run]
        copies = self.copies[run]
        return self.sequence[run] + place // copies, self.offset[run] + place % copies * length


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of waiting lengths with the largest sum up to ``room``."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, part = min(counts[length], room // length), 1
        while left and not reach >> room:
            times = min(part, left)
            more = (reach | reach << length * times) & mask
            if more != reach:
                steps.append((length, times, reach))
                reach = more
            left -= times
            part *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            used[length] = used.get(length, 0) + times
    return used


def plan_places(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> Places:
    """Places for every piece of a ``{length: pieces}`` histogram."""
    counts = {k: v for k, v in histogram.items() if v}
    taken, sequence, runs = dict.fromkeys(counts, 0), 0, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = fullest({k: v for k, v in counts.items() if v}, max_tokens - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, copies in sorted(chosen.items(), reverse=True):
            runs.append((length, taken[length], copies, sequence, offset))
            taken[length] += copies * times
            offset += copies * length
            counts[length] -= copies * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return Places(*(np.array(x, np.int64) for x in (zip(*sorted(runs)) if runs else [()] * 5)))


def _letters_apart(tokenizer_file: str) -> bool:
    """Whether a tokenizer lower-cases words, takes letters and the marks after them one by one, and looks up their bytes."""
    with open(tokenizer_file, encoding="utf-8") as f:
        config = json.load(f)
    normalizers = (config["normalizer"] or {}).get("normalizers", [])
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        [n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": LETTERS_APART} and steps[0]["invert"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
    )


@functools.cache
def word_ids(tokenizer_file: str) -> WordCodes:
    """Token ids of words as bytes; a Python worker keeps them from task to task.

    Where the tokenizer allows it, a word's ids are put together from those of its lower-cased
    letters, which its model encodes at once, and of the marks after them.
    """
    from tokenizers import Tokenizer

    tokenizer, apart = Tokenizer.from_file(tokenizer_file), _letters_apart(tokenizer_file)
    model = tokenizer.model

    def ids(word: str) -> bytes:
        letters = word.rstrip(MARKS) if apart else ""
        lower = letters.lower()
        # The tokenizer lower-cases a sigma at the end of a word unlike Python.
        if lower.isalpha() and "Σ" not in letters and is_normalized("NFC", letters):
            if lower != word:
                return codes[lower] + codes[word[len(letters):]]
            return array("I", [t.id for t in model.tokenize(lower.encode().decode("latin-1").translate(BYTE_CHARACTERS))]).tobytes()
        return array("I", tokenizer.encode(word, add_special_tokens=False).ids).tobytes() if word else b""

    codes = WordCodes(ids, CACHED_WORDS)
    return codes


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Token ids of each document with the end id, cut into pieces of at most ``max_tokens``.

    ``ids`` holds little-endian unsigned 32-bit ids.  ``nth`` numbers the pieces of
    a length within ``block``, the task that made them, so the result must be
    stored before it is used.  The tokenizer drops white space, so a text's ids
    are those of its words, which are cached.
    """

    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        codes, seen, block = word_ids(tokenizer_file), {}, TaskContext.get().partitionId()
        end, width = np.array([end_id], "<u4").tobytes(), 4 * max_tokens
        for doc_id, text in values:
            words = text.replace("\n", " ").split(" ") if text else []
            ids = b"".join(map(codes.__getitem__, words)) + end
            for piece, at in enumerate(range(0, len(ids), width)):
                part = ids[at : at + width]
                length = len(part) // 4
                nth = seen[length] = seen.get(length, -1) + 1
                yield block, nth, doc_id, piece, at // 4, length, part

    return map_rows(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), rows, f"{PIECES}, ids binary", text=6)


def place_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; other columns stay."""
    spark = pieces.sparkSession
    counts = stored(pieces.groupBy("block", "length").agg(F.count("*").alias("n")), "piece-counts")
    # At most max_tokens rows, one per length.
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    places = spark.sparkContext.broadcast(plan_places(histogram, max_tokens))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("block", "length", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = pieces.join(starts, ["block", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    kept = [c for c in pieces.columns if c not in ("block", "nth")]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.select(*kept).schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(batch["length"].to_numpy(), batch["nth"].to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, found)], [*kept, "sequence_id", "offset"])

    return numbered.select(*kept, "nth").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into as few sequences of ``max_tokens`` ids as the plan finds.

    One row per piece: doc_id, piece, start, length, ids, sequence_id, offset, where
    ``ids`` holds the tokens as little-endian unsigned 32-bit integers; see
    :func:`in_sequence_order` for writing them as training data.  A null text counts as
    empty and gives the end id alone; repeated and null ``doc_id`` rows are packed
    like any other; further columns are ignored; no rows give no rows.
    """
    return place_pieces(stored(tokenized_pieces(docs, tokenizer_file, max_tokens, end_id), "pieces"), max_tokens)


def in_sequence_order(packed: DataFrame) -> DataFrame:
    """Packed pieces with those of a sequence together and in order, so that their ``ids`` read one after another are the sequence."""
    return packed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
