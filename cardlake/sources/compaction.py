"""Compaction of landed lines: many small files become few large ones.

Live ingestion lands a file for every event or so, and each file costs later
reads an open and a task slot.  Compaction rewrites the lines of every folder, as
they are, into files of a planned size under the same folder names of a new root.
The old files stay, so readers switch when they like.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_BYTES = 128 << 20
# Trailing folders named key=value; Spark writes those as partition columns.
_LEVELS = r"((?:[^/=]+=[^/]+/)*)$"


class LostLines(RuntimeError):
    """The written folders do not hold the lines they should."""


def _readable(name: Column) -> Column:
    """A folder name without the escapes that Spark writes for special characters."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)


def _written(spark, root: str) -> DataFrame:
    """Lines and files of each folder under ``root``, read back."""
    inside = F.regexp_replace(_readable(F.col("_metadata.file_path")), r"[^/]*$", "")
    files = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
             .groupBy("_metadata.file_path").agg(F.count(F.lit(1)).alias("lines"), F.first(inside).alias("inside")))
    name = _readable(F.element_at(F.split("inside", F.lit("/compacted/")), -1))
    return files.groupBy(name.alias("name")).agg(F.sum("lines").alias("lines_after"), F.count(F.lit(1)).alias("files_after"))


def compact_lines(lines: DataFrame, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite ``file_path, line`` rows under ``root``/compacted, which must be new.

    A line's folder is its path up to the last slash.  Nothing is parsed, repaired or
    dropped, and the order of lines is free.  A folder gets one file for each
    ``target_bytes`` of its lines; all lines are read once to plan and once to write.

    Returns for each folder the files, lines and bytes it had and the files it has
    now.  Raises ``LostLines`` if a written folder has other line counts than its source.
    """
    spark = lines.sparkSession
    lines = lines.select("file_path", "line", F.regexp_replace("file_path", r"[^/]*$", "").alias("folder"))
    sizes = (lines.groupBy("folder", "file_path")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(F.octet_length("line"), F.lit(0))).alias("bytes"))
             .groupBy("folder").agg(F.count(F.lit(1)).alias("files_before"), F.sum("lines").alias("line_count"),
                                    F.sum("bytes").alias("byte_count"))
             .withColumn("pieces", F.greatest(F.round(F.col("byte_count") / target_bytes), F.lit(1)).cast("int")).checkpoint())
    total, most = sizes.agg(F.sum("byte_count"), F.max("pieces")).first()
    if most is None:
        return sizes.selectExpr("folder", "files_before", "line_count", "byte_count", "0L files_after")
    # Neighbouring partitions take the pieces of a folder, so no two end in one file.
    partitions = max(most, math.ceil(total / target_bytes), 2 * spark.sparkContext.defaultParallelism)
    piece = F.pmod(F.xxhash64("file_path", "line"), F.col("pieces")) + F.pmod(F.xxhash64("folder"), F.lit(partitions))
    dealt = lines.join(sizes.select("folder", "pieces"), "folder").repartitionById(partitions, piece.cast("int"))

    levels = F.regexp_extract("folder", _LEVELS, 1)
    layout = [F.expr("left(folder, length(folder) - length(levels))").alias("top"),
              F.regexp_extract_all("levels", F.lit("([^/=]+)=[^/]+/")).alias("keys")]
    # A lake has a handful of layouts, whatever the number of its folders.
    for top, keys in sizes.select("folder", levels.alias("levels")).select(*layout).distinct().toLocalIterator():
        values = F.regexp_extract_all(levels, F.lit("[^/=]+=([^/]+)/"))
        own = dealt.where(F.regexp_replace("folder", _LEVELS, "") == top).where(
            F.regexp_extract_all(levels, F.lit("([^/=]+)=[^/]+/")) == F.array(*map(F.lit, keys)).cast("array<string>"))
        columns = [_readable(values[i]).alias(key) for i, key in enumerate(keys)]
        (own.select(F.col("line").alias("compacted line"), *columns).write.mode("append").partitionBy(*keys)
         .text(f"{root}/compacted/{top}"))

    found = (sizes.join(_written(spark, f"{root}/compacted"), _readable(F.col("folder")) == F.col("name"), "left")
             .checkpoint())
    lost = found.where(~F.col("line_count").eqNullSafe(F.col("lines_after")))
    if not lost.isEmpty():
        raise LostLines(f"folder {lost.first().folder} was not written whole")
    return found.select("folder", "files_before", "line_count", "byte_count", "files_after")


def compacted_lines(spark, root: str) -> DataFrame:
    """The rewritten lines with their new paths, without ``root``."""
    path = F.element_at(F.split(_readable(F.col("_metadata.file_path")), F.lit("/compacted/")), -1)
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(f"{root}/compacted")
            .select(path.alias("file_path"), F.col("value").alias("line")))
