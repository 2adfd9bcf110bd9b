"""Mixing of text sources to target weights, in fixed-length blocks of words.

The words of a source, laid end to end, are cut into blocks.  Each source gets as
many slots as its target needs; a pseudorandom permutation of the slots deals them
to output shards, so each shard's source counts are a multinomial draw given the
totals.  Slots find their block through another permutation per source and are
joined to the documents by block number; :func:`mixed_parts` lists the whole mix so,
in the order of its shards.  Permutations are computed from the index
alone, so reruns agree and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import BLANK, read_documents, stored, word_count

BLOCK_WORDS = 128
#: Small sources get shorter blocks, so that they have this many and come near their target too.
LEAST_BLOCKS = 1024
SHARD_BLOCKS = 8192
_RUN = 65_536  # slots listed by one row
_BUCKETS = 1024


def permuted(index: Column, size: Column, *seed: Column, rounds: int = 24) -> Column:
    """A pseudorandom permutation of ``0..size-1`` by swap-or-not rounds."""

    def swap(x: Column, turn: Column) -> Column:
        # Each round pairs x with key - x and swaps the pair or not, by one bit.
        other = F.pmod(F.xxhash64(*seed, turn) - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), turn, *seed) % 2 == 0, x).otherwise(other)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("bigint"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``(source, source_size)`` gains ``number``, ``target`` and ``block_words``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source; what is
    left over goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("number", F.row_number().over(ordered) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    limited = numbered.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * most)
    # Sources reach their limit in the order of limit / weight; the level is where the rest share what is left.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("level", (F.sum("source_size").over(everything) * share - before) / left)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))
    level = F.coalesce(F.min(fits).over(everything)["level"], F.lit(float("inf")))
    block_words = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.ceil(F.col("source_size") / LEAST_BLOCKS))).alias("block_words")
    return levels.select("source", "source_size", "number", F.least("limit", level * F.col("weight")).alias("target"), block_words)


def document_places(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size, start)``: where each document begins among the words of its source."""
    sizes = stored(docs.select("doc_id", F.col("source").cast("string"), word_count("text").alias("size")), "sizes")
    placed = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(_BUCKETS)))
    inside = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    buckets = placed.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    first = F.sum("n").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = buckets.select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(first, F.lit(0)).alias("first"))
    inner = placed.withColumn("inside", F.coalesce(inside, F.lit(0)))
    return inner.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))).select(
        "doc_id", "source", "size", (F.col("first") + F.col("inside")).alias("start")
    )


def mixed_blocks(targets: DataFrame, shard_blocks: int = SHARD_BLOCKS, seed: int = 1) -> DataFrame:
    """The mix as blocks: ``(shard, slot, number, block, turn)``, where ``number`` names the source.

    A source that is taken more than once gives every block in each full turn and a
    random part of its blocks in the last.
    """
    size, target, block_words = F.col("source_size"), F.col("target"), F.col("block_words")
    blocks = F.ceil(size / block_words)
    turns = F.floor(target / size)
    rest = F.least(blocks, F.round((target - turns * size) / block_words).cast("bigint"))
    counted = targets.where("source_size > 0").select("number", blocks.alias("blocks"), (turns * blocks + rest).alias("slots"))
    before = F.coalesce(F.sum("slots").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = counted.withColumn("before", before).withColumn("total", F.sum("slots").over(Window.partitionBy())).where("slots > 0")
    # List the slots in two steps, so that a large source is listed by many tasks.
    runs = counted.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / _RUN))))
    # The number of partitions is given, as the few rows would otherwise be merged into one task.
    spread = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "run")
    last = F.least(F.col("slots"), (F.col("run") + 1) * _RUN) - 1
    slots = spread.withColumn("i", F.explode(F.sequence(F.col("run") * _RUN, last)))
    place = permuted(F.col("before") + F.col("i"), F.col("total"), F.lit(seed))
    return slots.withColumn("place", place).select(
        F.floor(F.col("place") / shard_blocks).alias("shard"),
        (F.col("place") % shard_blocks).alias("slot"),
        "number",
        permuted(F.col("i") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("number")).alias("block"),
        F.floor(F.col("i") / F.col("blocks")).alias("turn"),
    )


def taken_parts(places: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(shard, slot, doc_id, turn, start, words)``: what each block takes of each document, ``start`` in words of the document.

    ``places`` has doc_id, number, block_words, size and start.
    """
    start, length = F.col("start"), F.col("block_words")
    end = start + F.col("size")
    pieces = places.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(start / length), F.floor((end - 1) / length))))
    begin = F.greatest("start", F.col("block") * length)
    words = F.least(end, (F.col("block") + 1) * length) - begin
    # Blocks are listed from a few targets, whose size Spark takes for theirs; they grow with the corpus and must not be broadcast.
    return pieces.select("doc_id", "number", "block", (begin - start).alias("start"), words.alias("words")).join(
        blocks.hint("merge"), ["number", "block"]
    ).select("shard", "slot", "doc_id", "turn", "start", "words")


def mix_plan(docs: DataFrame, **settings) -> tuple[DataFrame, DataFrame]:
    """``(places, parts)``: every document with its source's size and target, and the parts taken."""
    places = stored(document_places(docs), "places")
    targets = source_targets(places.groupBy("source").agg(F.sum("size").alias("source_size")), **settings)
    targets = stored(targets, "targets").withColumnRenamed("source", "s")
    named = places.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return named, taken_parts(named, mixed_blocks(targets))


def mixed_parts(docs: DataFrame, **settings) -> DataFrame:
    """The mix in its order, for writing shard by shard: ``(shard, slot, doc_id, turn, start, words)``.

    Each row names the ``words`` from word ``start`` of a document that stand at a slot;
    takes what :func:`mix_sizes` takes.
    """
    return mix_plan(docs, **settings)[1]


def mix_sizes(docs: DataFrame, **settings) -> DataFrame:
    """How much the mix takes of each document: doc_id, size, source_size, target, taken and n_shards.

    Takes ``doc_id``, ``source`` and ``text``; further columns are ignored.  A null
    text has no words; a null source is a source of its own, ordered last.  Rows that
    repeat a doc_id each show what is taken of all of them; a null doc_id shows 0.
    """
    named, parts = mix_plan(docs, **settings)
    shards = parts.groupBy("doc_id", "shard").agg(F.sum("words").alias("words"))
    taken = shards.groupBy("doc_id").agg(F.sum("words").alias("taken"), F.count("*").alias("n_shards"))
    return named.select("doc_id", "size", "source_size", "target").join(taken, "doc_id", "left").fillna(0, ["taken", "n_shards"])


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: one row per document and turn, holding the words taken.

    Blank runs inside a part stay as they are.  Documents of which nothing is taken,
    or without a doc_id, are left out.  ``n_chars``, if there is one, is counted anew.
    """
    _, parts = mix_plan(docs, **settings)
    taken = parts.groupBy("doc_id", "turn").agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("_parts"))
    # A word with the blanks behind it; a text is the sum of its words.
    words = F.split(F.regexp_replace("text", f"^{BLANK}+", ""), f"(?<={BLANK})(?={BLANK.replace('[', '[^')})")
    cut = taken.select(F.col("doc_id").alias("_taken_id"), "_parts")
    joined = docs.select("*", words.alias("_words")).join(cut, F.col("doc_id") == F.col("_taken_id"))
    pieces = F.transform("_parts", lambda p: F.array_join(F.slice("_words", (p["start"] + 1).cast("int"), p["words"].cast("int")), ""))
    mixed = joined.withColumn("text", F.array_join(pieces, ""))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def mixed_document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to source weights 3, 1, 2 and 150 % of their words."""
    return mix_sizes(read_documents(spark, folder))
