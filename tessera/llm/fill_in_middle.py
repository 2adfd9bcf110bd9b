"""Fill-in-the-middle training texts by block rotation in place.

A text is cut at two random places into prefix, middle and suffix.  The sentinels are
written between the parts of one byte buffer, and a rotation then exchanges two
neighbouring blocks where they lie, by reversing each and then both together.  A
rotation is undone by another one, so the original comes back exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import map_rows, read_documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def unit_starts(data: bytes) -> np.ndarray:
    """Where the units of a UTF-8 text begin: runs of A-Z and a-z, and single other characters."""
    raw = np.frombuffer(data, np.uint8)
    letter = ((raw | 32) - np.uint8(97)) < 26
    begins = (raw & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def rotate(buffer: np.ndarray, start: int, cut: int, end: int) -> None:
    """Exchange the blocks ``start:cut`` and ``cut:end`` of ``buffer`` in place, by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def draws(doc_id: int, seed: int) -> tuple[int, int, int, int]:
    """Four random 32-bit numbers of a document, the same in every run."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4))


def with_sentinels(data: bytes, first: int, second: int, form: str) -> bytes:
    """The text with its middle, bytes ``first`` to ``second``, moved to the end in the order of ``form``."""
    buffer = bytearray(PREFIX + data[:first] + MIDDLE + data[first:second] + SUFFIX + data[second:])
    start = 0 if form == "spm" else len(PREFIX) + first
    rotate(np.frombuffer(buffer, np.uint8), start, len(PREFIX) + second + len(MIDDLE), len(buffer))
    return bytes(buffer)


def original(data: bytes, form: str) -> bytes:
    """The text that :func:`with_sentinels` was given; plain texts are returned as they are."""
    if form == "plain":
        return data
    buffer = bytearray(data)
    suffix, prefix = data.index(SUFFIX), data.index(PREFIX)
    # The suffix stands before the blocks that it changed places with.
    after = prefix if form == "spm" else data.index(MIDDLE)
    rotate(np.frombuffer(buffer, np.uint8), suffix, after, len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Turn ``percent`` of the documents into fill-in-the-middle form.

    Needs ``doc_id`` and ``text``; further columns are ignored.  Returns doc_id, n (units
    of the text), form, prefix_chars, middle_chars (characters; null if plain) and
    output, the new text.  The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first, for ``suffix_first_percent`` of them) or ``plain``, the text as it was, which
    also holds for empty texts and those that contain a sentinel.  A null text is empty.
    Cuts and form depend on doc_id and ``seed`` alone: rows that repeat a doc_id draw
    alike, and a null doc_id draws as one id of its own.  Undo it with :func:`restored_texts`.
    """

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            data = text or b""
            starts = unit_starts(data)
            n = len(starts)
            h1, h2, h3, h4 = draws(doc_id, seed)
            if not data or h3 % 100 >= percent or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
                yield doc_id, n, "plain", None, None, text or b""
                continue
            form = "spm" if h4 % 100 < suffix_first_percent else "psm"
            first, second = (int(starts[x]) if x < n else len(data) for x in sorted((h1 % (n + 1), h2 % (n + 1))))
            chars = [len(part.decode("utf-8", "replace")) for part in (data[:first], data[first:second])]
            yield doc_id, n, form, *chars, with_sentinels(data, first, second, form)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
    schema = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary"
    return map_rows(texts, run, schema, text=5).withColumn("output", F.col("output").cast("string"))


def restored_texts(made: DataFrame) -> DataFrame:
    """``made`` (``output``, ``form`` and any other columns) with ``restored``, the text before the change.

    A null output gives an empty text.
    """
    kept = [c for c in made.columns if c not in ("output", "form", "restored")]
    schema = ", ".join(f"`{c}` {made.schema[c].dataType.simpleString()}" for c in kept)

    def run(values: Iterator[tuple]) -> Iterator[tuple]:
        for output, form, *rest in values:
            yield output, form, original(output or b"", form), *rest

    columns = [F.col("output").cast("binary").alias("output"), "form", *kept]
    texts = map_rows(made.select(*columns), run, ", ".join(["output binary, form string, restored binary", *([schema] if kept else [])]), text=2)
    return texts.select(F.col("output").cast("string"), "form", F.col("restored").cast("string"), *kept)


def documents_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in fill-in-the-middle form, as digests of the new and of the restored text."""
    made = restored_texts(fill_in_middle(read_documents(spark, folder)))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
