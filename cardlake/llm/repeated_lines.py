"""Removal of lines that many documents repeat.

Every line gets a key: the line without white space at its ends, A-Z as a-z.
Lines travel as hashes of their keys, never as text, and what comes back to a
document is a compressed bitmap of the lines it loses.

Plan: line hashes are computed once and written to the checkpoint folder, as
both the sampling and the sorting of a range partitioning read them.  They are
range-partitioned by (key, document) and sorted by document and position inside
each partition, so a line that a third of all documents hold spreads over many
tasks.  Each task streams its sorted rows into one first occurrence per key and
document, and those are counted per key with partial sums before the next
shuffle.  All steps are DataFrame expressions.

Keys are compared by two hashes of 96 bits together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import checkpoint_root
from cardlake.sources.tables import read_table

MIN_DOCUMENTS = 10
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BITS = 64
JOIN_PARTS = 8


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def text_lines(text: Column) -> Column:
    """The lines of a text; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                          keep_first: bool = False) -> DataFrame:
    """Which lines each document loses, as a compressed bitmap.

    A line goes if at least ``min_documents`` different documents hold its key;
    with ``keep_first``, its first occurrence by document and position stays.
    Blank lines always stay.  Returns one row for each document that loses
    lines: ``doc_id`` and ``dropped``, a map from the number of a 64-line
    stretch to its bits, holding only stretches with a dropped line.
    """
    checkpoint_root(docs.sparkSession)
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.posexplode(F.transform(text_lines(F.col("text")), _key_hashes))
                     .alias("position", "key"))
             .where("key is not null").checkpoint())
    ranged = (lines.repartitionByRange("key", "doc_id")
              .sortWithinPartitions("key", "doc_id", "position"))
    holders = ranged.groupBy("key", "doc_id").agg(F.min("position").alias("position"))
    repeated = (holders.groupBy("key")
                .agg(F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "position")).alias("first"))
                .where(F.col("documents") >= min_documents).drop("documents"))
    # A line may have most rows of the corpus: its documents meet it in several parts.
    parts = repeated.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    dropped = ranged.withColumn("part", F.pmod(F.hash("doc_id"), F.lit(JOIN_PARTS))).join(parts, ["key", "part"])
    if keep_first:
        dropped = dropped.where(F.struct("doc_id", "position") != F.col("first"))
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    stretches = (dropped.groupBy("doc_id", F.expr(f"position div {WORD_BITS}").alias("stretch"))
                 .agg(F.bit_or(bit).alias("bits")))
    return stretches.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("stretch", "bits"))).alias("dropped"))


def _key_hashes(line: Column) -> Column:
    key = line_key(line)
    return F.when(key != "", F.struct(F.xxhash64(key).alias("a"), F.hash(key).alias("b")))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                        keep_first: bool = False) -> DataFrame:
    """``docs`` without the lines that ``repeated_line_bitmaps`` marks.

    Adds ``n_lines`` (before dropping), ``n_dropped`` and ``kept_text``, the
    other lines joined by newlines; all columns of ``docs`` stay as they are.
    A null text is one empty line.  Rows with the same id count as one
    document; rows without an id neither count nor lose lines.
    """
    marks = repeated_line_bitmaps(docs, min_documents, keep_first)
    marks = marks.select(F.col("doc_id").alias("__marked"), F.col("dropped").alias("__dropped"))
    lines = text_lines(F.col("text"))
    stretch = F.col("__dropped")

    def stays(line: Column, position: Column) -> Column:
        bits = F.coalesce(F.element_at(stretch, (position / WORD_BITS).cast("long")), F.lit(0).cast("long"))
        return F.getbit(bits, position % WORD_BITS) == 0

    kept = F.when(stretch.isNull(), lines).otherwise(F.filter(lines, stays))
    return (docs.join(marks, F.col("doc_id") == F.col("__marked"), "left")
            .withColumn("__kept", kept)
            .withColumns({"n_lines": F.size(lines).cast("long"),
                          "n_dropped": (F.size(lines) - F.size("__kept")).cast("long"),
                          "kept_text": F.array_join("__kept", "\n")})
            .drop("__marked", "__dropped", "__kept"))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and the digest of the kept text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped",
                                            F.sha2("kept_text", 256).alias("kept_sha256"))


REPEATED_LINE_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, line, position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
         unnest(parts) WITH ORDINALITY AS u(line, position)
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(r.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE r.key IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN repeated r USING (key)
GROUP BY doc_id
"""
