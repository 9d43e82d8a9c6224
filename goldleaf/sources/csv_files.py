"""Landed CSV files on storage, as numbered text lines.

``read_landed_files`` turns files into the ``(file_path, line_no, line)`` rows
that ``goldleaf.sources.csv_lines`` classifies and loads, so files on storage and
lines already captured in a table go through the same parser.

A file may be larger than any machine's memory: Spark reads it in splits. A line
only knows its place within its split, so lines are stored once with that place;
the lines of each split are counted, and running sums over the splits of a file
give each of them its first line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.sources.scratch import stored


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all ``.csv`` files below ``folder``, numbered from 1; ``file_path`` is the path below the folder.

    Only a line feed ends a line, so a carriage return before it stays in the text, and the parser drops it. A file
    that ends in a line feed has no empty last line.
    """
    reader = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").option("lineSep", "\n")
    below = f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/"
    root = folder.rstrip("/").split("://")[-1].removeprefix("file:")
    start = F.when(F.locate(f"{root}/", F.col("path")) > 0, F.locate(f"{root}/", F.col("path")) + len(root) + 1)
    lines = reader.text(folder).select(
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    # A store may show its paths under another name; then the folder's own name marks where they begin.
    start = F.coalesce(start, F.locate(below, F.col("path")) + len(below))
    lines = stored(lines.withColumn("file_path", F.col("path").substr(start, F.length("path"))).drop("path"), "landed-lines")
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(splits, ["file_path", "split"]).select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line")
