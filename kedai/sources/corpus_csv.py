"""Raw corpus files in CSV form, as the venue data is delivered."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.session import FS


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files with each header; only one line of each file reaches the driver."""
    # Spark reports paths URL-encoded but does not read them so.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file")
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        file, F.monotonically_increasing_id().alias("line"), "value")
    lines = lines.groupBy("file").agg(F.min_by("value", "line")).collect()
    found = defaultdict(list)
    for file, line in lines:
        found[tuple(next(csv.reader([line.removeprefix("\ufeff")]), ()))].append(file)
    return found


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files as strings, with ``src_file`` (the file's name) and an in-file ``src_line``.

    Quoted fields may hold newlines and doubled quotes, so the reader runs in
    multi-line mode (one task per file); ``src_line`` increases with the
    position in the file, which is all the id numbering needs.  Files may have
    their columns in different orders; a column that only some have is null in
    the others.  A missing path is an error.
    """
    if not FS(spark, path).exists(path):
        raise FileNotFoundError(f"corpus file not found: {path}")
    parts = [
        spark.read.csv(files, header=True, multiLine=True, escape='"', inferSchema=False)
        .select("*", F.col("_metadata.file_name").alias("src_file"), F.monotonically_increasing_id().alias("src_line"))
        for files in _files_by_header(spark, path).values()
    ]
    if not parts:
        raise FileNotFoundError(f"no corpus records in {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
