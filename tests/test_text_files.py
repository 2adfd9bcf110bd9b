from __future__ import annotations

import math
import os

import pytest
from sqlcheck import rows

from tessera.operators import text
from tessera.plans import link_jobs, text_jobs


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content.encode("utf-8"))


def test_folder_index_counts_empty_files_and_any_line_end(spark, scratch):
    folder = f"{scratch}/texts"
    write_files(folder, {"C# 5%.txt": "\ufeffred red\rblue", "b.txt": "red\r\n\nblue\n", "empty": "", ".hidden": "red", "_part=1": "red"})
    got = {(t, d): w for t, d, w in rows(text_jobs.raw_folder_index_job(spark, folder, f"{scratch}/out"), "term", "doc_id", "tfidf")}
    idf = math.log10(1 + 3 // 2)
    assert got == pytest.approx({("red", "C# 5%.txt"): (1 + math.log10(2)) * idf, ("blue", "C# 5%.txt"): idf,
                                 ("red", "b.txt"): idf, ("blue", "b.txt"): idf})
    assert spark.read.text(f"{scratch}/out/text").count() == 4


def test_dump_ranks_do_not_depend_on_files_or_read_parts(spark, scratch):
    pages = [f"<title>p{i}</title> <text>[[p{i * 7 % 30}]] [[p{i // 2}]]</text>" for i in range(30)]
    write_files(f"{scratch}/one", {"dump": "\n\n".join(pages)})
    write_files(f"{scratch}/two", {"a": "\r\n".join(pages[:9]), "b": "no page\n" + "\n".join(pages[9:])})
    want = dict(rows(link_jobs.raw_dump_pagerank_job(spark, f"{scratch}/one")))
    part = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        got = dict(rows(link_jobs.raw_dump_pagerank_job(spark, f"{scratch}/two")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
    assert len(want) == 30 and got == pytest.approx(want)
