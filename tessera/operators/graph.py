"""Link-graph operators: edges, in-link indexes and PageRank.

Links are the non-overlapping ``[[...]]`` matches of a page body with every
``[[`` and ``]]`` removed; empty results are dropped.  Link text is kept as is, so
``A`` and ``A|b`` are different targets.  Duplicates and self-links count.

PageRank follows a fixed recipe whose numbers are part of the answer:

* ``N`` is the number of well-formed page lines; every title starts at ``1/N``;
* ``r[k+1](v) = (1 - d) + d * sum over links u->v of r[k](u) / out(u)``, with
  ``d = 0.85`` and ``out(u)`` counting links with multiplicity over all lines of
  title ``u``;
* exactly ten rounds, no convergence test; mass of pages without links is lost;
* the ranked nodes are the titles with links together with every link target,
  page or not.

The edge table is aggregated to ``(src, dst, weight)`` once, hash-partitioned by
``src`` and checkpointed, so each round shuffles only the rank vector into the
join.  Every finished round is written to a state folder, which both cuts the
lineage and lets a stopped run resume from its last round.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.storage import committed_attempt, new_attempt

LINK_PATTERN = r"\[\[.*?\]\]"
DAMPING = 0.85
ITERATIONS = 10
# Ranks are compared by this many decimals of their leading digit, so differences of
# rounding tie whatever the size of the rank.
RANK_ORDER_DECIMALS = 11
# Links that one bucket of the stored edge table is meant for: some hundred megabytes, as a bucket is read by one task.
LINKS_PER_BUCKET = 5_000_000


def body_links(body: Column) -> Column:
    """Array of the kept links of a page body, in order."""
    matches = F.regexp_extract_all(body, F.lit(LINK_PATTERN), F.lit(0))
    cleaned = F.transform(matches, lambda m: F.replace(F.replace(m, F.lit("[["), F.lit("")), F.lit("]]"), F.lit("")))
    return F.array_remove(cleaned, "")


def extract_links(pages: DataFrame) -> DataFrame:
    """``(dump_file, line_pos, pos, src, dst)``: one row per kept link, pos counting within the line."""
    return pages.select(
        "dump_file", "line_pos", F.col("title").alias("src"), F.posexplode(body_links(F.col("body"))).alias("pos", "dst")
    ).select("dump_file", "line_pos", "pos", "src", "dst")


def inlink_index(links: DataFrame) -> DataFrame:
    """``(dst, sources)``: every linking title per target, sorted, duplicates kept.

    One row holds all in-links of its target, so hub targets make long rows; the
    ranking and the counts below never build these lists.
    """
    return links.groupBy("dst").agg(F.sort_array(F.collect_list("src")).alias("sources"))


def distinct_titles(pages: DataFrame) -> DataFrame:
    return pages.select(F.col("title").alias("node")).distinct()


def inlink_counts(pages: DataFrame) -> DataFrame:
    """``(dst, n_links, n_sources, is_page)`` without building lists.

    One pass over the pages: each page emits a row for its own title and one per
    link, so links and titles meet in the same aggregation instead of a join.
    The first aggregation, on (name, source), combines map-side, so a hub target
    reaches the second one as one row per distinct linking title.
    """
    title_row = F.array(F.struct(F.col("title").alias("dst"), F.lit(None).cast("string").alias("src")))
    link_rows = F.transform(body_links(F.col("body")), lambda d: F.struct(d.alias("dst"), F.col("title").alias("src")))
    rows = pages.select(F.inline(F.concat(title_row, link_rows)))
    per_source = rows.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    is_link = F.col("src").isNotNull()
    return (
        per_source.groupBy("dst")
        .agg(
            F.sum(F.when(is_link, F.col("n"))).alias("n_links"),
            F.count_if(is_link).alias("n_sources"),
            F.max(~is_link).alias("is_page"),
        )
        .where(F.col("n_links").isNotNull())
        .select("dst", F.col("n_links").cast(T.LongType()), F.col("n_sources").cast(T.LongType()), "is_page")
    )


def missing_link_targets(pages: DataFrame) -> DataFrame:
    """``(dst, n_links, n_sources)`` for targets that equal no title."""
    return inlink_counts(pages).where(~F.col("is_page")).select("dst", "n_links", "n_sources")


def page_count(pages: DataFrame) -> DataFrame:
    """One row ``n_pages``: well-formed page lines, shared titles counted per line."""
    return pages.agg(F.count(F.lit(1)).alias("n_pages"))


def init_ranks(pages: DataFrame, links: DataFrame, n_pages: DataFrame) -> DataFrame:
    """``(node, rank, out_degree, out_links)`` for every distinct title; links in dump order."""
    ordered = links.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dump_file", "line_pos", "pos", "dst"))).alias("ls")
    )
    return (
        distinct_titles(pages)
        .join(ordered.withColumnRenamed("src", "node"), "node", "left")
        .crossJoin(F.broadcast(n_pages.select("n_pages")))
        .select(
            "node",
            (F.lit(1.0) / F.col("n_pages")).alias("rank"),
            F.coalesce(F.size("ls"), F.lit(0)).cast(T.LongType()).alias("out_degree"),
            F.coalesce(F.transform("ls", lambda s: s["dst"]), F.array().cast("array<string>")).alias("out_links"),
        )
    )


def weighted_edges(links: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(src, dst, n_links, weight)`` with ``weight = n_links / out(src)``, hash-partitioned by src.

    Repartitioning on ``src`` first lets the pair count, the out-degree window and
    every later join on ``src`` share one partitioning.
    """
    spark = links.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        links.select("src", "dst").repartition(p, "src")
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))
    )
    out_degree = F.sum("n_links").over(Window.partitionBy("src"))
    return pairs.select("src", "dst", "n_links", (F.col("n_links") / out_degree).alias("weight"))


def rank_contributions(links: DataFrame, n_pages: DataFrame) -> DataFrame:
    """``(src, dst, n_links, contribution)``: the first round's messages from ``1/N`` starting ranks."""
    return weighted_edges(links).crossJoin(F.broadcast(n_pages.select("n_pages"))).select(
        "src", "dst", "n_links", (F.col("weight") / F.col("n_pages")).alias("contribution")
    )


def teleport(damping: float) -> float:
    """The constant term ``1 - d``, rounded so that ``d = 0.85`` gives exactly 0.15."""
    return round(1.0 - damping, 12)


def rank_round(edges: DataFrame, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One round: ``(node, rank)`` for every sender and every target.

    ``ranks`` needs a rank for each sender.  Every edge row sends its share to its
    target and a zero to its source, so senders without in-links still get
    ``1 - d``; the zeros of one source fold together in the map-side partial
    aggregation, and the edge table is scanned once per round.
    """
    joined = edges.join(ranks.withColumnRenamed("node", "src"), "src")
    messages = joined.select(F.inline(F.array(
        F.struct(F.col("dst").alias("node"), (F.col("weight") * F.col("rank")).alias("c")),
        F.struct(F.col("src").alias("node"), F.lit(0.0).alias("c")),
    )))
    return messages.groupBy("node").agg((F.lit(teleport(damping)) + F.lit(damping) * F.sum("c")).alias("rank"))


def starting_ranks(edges: DataFrame, n_pages: DataFrame) -> DataFrame:
    """``1/N`` for every sending title; the other titles send nothing in the first round."""
    senders = edges.select("src").distinct()
    return senders.crossJoin(F.broadcast(n_pages.select("n_pages"))).select(
        F.col("src").alias("node"), (F.lit(1.0) / F.col("n_pages")).alias("rank")
    )


def pagerank_step(links: DataFrame, n_pages: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``(node, rank)`` after one round from the ``1/N`` start."""
    edges = weighted_edges(links)
    return rank_round(edges, starting_ranks(edges, n_pages), damping)


def _write_text(spark: SparkSession, path: str, content: str) -> None:
    spark.createDataFrame([(content,)], "value string").coalesce(1).write.text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()["value"]


def edge_buckets(links: DataFrame, links_per_bucket: int = LINKS_PER_BUCKET) -> int:
    """Buckets for the edge table: as many as its links need, and no fewer than the session's shuffle partitions."""
    conf = links.sparkSession.conf
    needed = -(-links.count() // links_per_bucket)
    most = int(conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(needed, int(conf.get("spark.sql.shuffle.partitions"))), most)


def _bucketed_edges(links: DataFrame, state_dir: str, buckets: int) -> DataFrame:
    """The weighted edges as a table bucketed by ``src``, stored under ``state_dir/edges``.

    Reading a bucketed table yields a known hash partitioning on ``src``, so the
    join of every round shuffles only the rank vector.  A committed copy from an
    earlier run of the same state folder is registered again instead of rebuilt.
    """
    spark = links.sparkSession
    if committed_attempt(spark, f"{state_dir}/edges") is None:
        path = new_attempt(f"{state_dir}/edges")
        (weighted_edges(links, buckets).write.bucketBy(buckets, "src")
         .option("path", path).saveAsTable(_edges_table_name(path)))
    return stored_edges(spark, state_dir, buckets)


def _edges_table_name(path: str) -> str:
    return "tessera_edges_" + hashlib.sha1(path.encode("utf-8")).hexdigest()[:16]


def stored_edges(spark: SparkSession, state_dir: str, buckets: int) -> DataFrame:
    """The committed bucketed edge table of a state folder, registered in the session catalog."""
    path = committed_attempt(spark, f"{state_dir}/edges")
    if path is None:
        raise ValueError(f"state folder {state_dir} holds no committed edge table")
    name = _edges_table_name(path)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (src STRING, dst STRING, n_links BIGINT, weight DOUBLE) "
        f"USING parquet CLUSTERED BY (src) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return spark.table(name)


def pagerank(links: DataFrame, n_pages: DataFrame, state_dir: str, iterations: int = ITERATIONS,
             damping: float = DAMPING, buckets: int | None = None) -> DataFrame:
    """``(node, rank)`` after ``iterations`` rounds, resuming from rounds already in ``state_dir``.

    Round ``k`` is stored as a committed attempt under ``state_dir/round_k``; a
    rerun with the same folder starts after the last finished round and reads the
    stored edges, so the dump is not parsed again.  A round left half-written by
    a stopped run is ignored, not removed.  The folder also records the settings,
    and a rerun with other settings is refused rather than mixing runs.
    """
    spark = links.sparkSession
    meta = committed_attempt(spark, f"{state_dir}/settings")
    if meta is not None:
        settings = json.loads(_read_text(spark, meta))
        if settings["damping"] != damping or (buckets and settings["buckets"] != buckets):
            raise ValueError(f"state folder {state_dir} holds a run with other settings")
    else:
        settings = {"damping": damping, "buckets": buckets or edge_buckets(links)}
        _write_text(spark, new_attempt(f"{state_dir}/settings"), json.dumps(settings))

    edges = _bucketed_edges(links, state_dir, settings["buckets"])
    done, ranks = 0, None
    for k in range(iterations, 0, -1):
        found = committed_attempt(spark, f"{state_dir}/round_{k}")
        if found is not None:
            done, ranks = k, spark.read.parquet(found)
            break
    if ranks is None:
        ranks = starting_ranks(edges, n_pages)
    for k in range(done + 1, iterations + 1):
        path = new_attempt(f"{state_dir}/round_{k}")
        rank_round(edges, ranks, damping).write.parquet(path)
        ranks = spark.read.parquet(path)
    return ranks


def rank_order() -> list:
    """Highest rank first; ranks that differ only in rounding, relative to their size, are ordered by node."""
    size = F.pow(F.lit(10.0), F.floor(F.log10("rank")))
    return [F.desc(F.round(F.col("rank") / size, RANK_ORDER_DECIMALS) * size), F.asc("node")]


def rank_listing(ranks: DataFrame, k: int = 100) -> DataFrame:
    """``(position, node, rank)``: the k highest ranks, ties by node.

    The limit runs as a per-partition top-k before one small final sort.
    """
    top = ranks.orderBy(*rank_order()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*rank_order())).alias("position"), "node", "rank")


def category_listing(links: DataFrame, ranks: DataFrame, k: int = 10) -> DataFrame:
    """``(category, position, title, rank)``: the k highest-ranked pages that link to each category, ties by title.

    A category is a link target that begins with ``Category:``, without what follows its
    first ``|``.  A page counts once however often it links there.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    name = F.substring_index("dst", "|", 1)
    members = links.where(name.startswith("Category:")).select(F.col("src").alias("node"), name.alias("category")).distinct()
    position = F.row_number().over(Window.partitionBy("category").orderBy(*rank_order()))
    best = members.join(ranks, "node").withColumn("position", position).where(F.col("position") <= k)
    return best.select("category", "position", F.col("node").alias("title"), "rank")


def ranked_lines(ranks: DataFrame) -> DataFrame:
    """``node<TAB>rank`` text lines in rank order, sorted by a range-partitioned sort."""
    return ranks.orderBy(*rank_order()).select(
        F.concat("node", F.lit("\t"), F.col("rank").cast("string")).alias("line")
    )
