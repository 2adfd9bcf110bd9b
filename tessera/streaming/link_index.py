"""The in-link index kept current while dump lines arrive.

Each micro-batch is parsed on its own: malformed lines go to the quarantine and
the links of its pages are stored once as ``(dst, src)`` rows.  The index is the
stored links grouped by target with sorted sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.graph import extract_links, inlink_index
from tessera.session import output_path
from tessera.sources.wiki import malformed_lines, parse_pages
from tessera.streaming.common import BatchStore, run_available, stream_table

LINK_SCHEMA = T.StructType([T.StructField("dst", T.StringType()), T.StructField("src", T.StringType())])
MALFORMED_SCHEMA = T.StructType([
    T.StructField("dump_file", T.StringType()),
    T.StructField("line_pos", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def run_link_index(spark: SparkSession, folder: str, state_dir: str,
                   max_files: int | None = None) -> tuple[BatchStore, BatchStore]:
    links = BatchStore(spark, f"{state_dir}/links", LINK_SCHEMA)
    quarantine = BatchStore(spark, f"{state_dir}/quarantine", MALFORMED_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        quarantine.write(malformed_lines(lines), batch_id)
        links.write(extract_links(parse_pages(lines)).select("dst", "src"), batch_id)
        lines.unpersist()

    run_available(stream_table(spark, folder, "wiki_lines", max_files), f"{state_dir}/checkpoint", handle)
    return links, quarantine


def streaming_link_index_job(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The in-link index over every line read so far."""
    links, _ = run_link_index(spark, folder, state_dir or output_path(spark, "stream-links"))
    return inlink_index(links.read())
