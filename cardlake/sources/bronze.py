"""Bronze: canonical events as JSON lines under Hive-style partition folders
``source=S/type=T/dt=YYYY-MM-DD/hour=HH``, and the load from bronze into the
five-column raw event table.

Lines are written and read as *text*, and the envelope is taken from each
line, never from folder names: a folder holds a sanitised ``source`` and
``hour=05`` would come back from partition discovery as the number 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions.json_values import is_single_json_value, variant_text
from cardlake.functions.text import path_segment
from cardlake.functions.times import iso_utc_text, parse_instant
from cardlake.session import checkpoint_root

ENVELOPE_FIELDS = ["event_id", "source", "event_type", "payload", "inserted_at", "ingested_at"]
RAW_COLUMNS = ["event_id", "source", "event_type", "payload", "inserted_at"]
PARTITION_COLUMNS = ["source", "type", "dt", "hour"]
MAX_RECORDS_PER_FILE = 100_000


def canonical_line(event_id: Column, source: Column, event_type: Column, payload_json: Column,
                   inserted_at_text: Column, ingested_at_text: Column,
                   lineage: dict[str, Column] | None = None) -> Column:
    """One canonical event as a JSON object; the payload is nested JSON, or a
    JSON string where its text is not exactly one JSON value.

    ``lineage`` adds delivery fields (such as batch id and position) after the
    six envelope fields; loading into raw ignores them.
    """
    payload = (F.when(is_single_json_value(payload_json), F.try_parse_json(payload_json))
               .otherwise(payload_json.cast("variant")))
    fields = [event_id.alias("event_id"), source.alias("source"), event_type.alias("event_type"),
              payload.alias("payload"), inserted_at_text.alias("inserted_at"),
              ingested_at_text.alias("ingested_at")]
    fields += [value.alias(name) for name, value in (lineage or {}).items()]
    return F.to_json(F.struct(*fields))


def write_bronze(events: DataFrame, root: str, ingested_at: Column) -> None:
    """Append canonical events (string envelope, JSON text payload) as lines.

    The write is narrow: each task writes its own files into each partition
    folder it touches, so one busy source or hour cannot pile onto a single
    task, and no shuffle precedes the write.
    """
    lines = events.select(
        path_segment(F.col("source")).alias("source"), path_segment(F.col("event_type")).alias("type"),
        F.date_format(ingested_at, "yyyy-MM-dd").alias("dt"), F.date_format(ingested_at, "HH").alias("hour"),
        canonical_line(F.col("event_id"), F.col("source"), F.col("event_type"), F.col("payload"),
                       F.col("inserted_at"), iso_utc_text(ingested_at)).alias("value"))
    (lines.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*PARTITION_COLUMNS).text(root))


def read_bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines as ``file_path, line_number, line`` (line numbers from 1).

    Large files are split over tasks.  A line's number is its place in its split
    plus the lines of the file's splits before it; only one row per split is
    summed for that.  The lines are checkpointed first, as both steps must see the
    same splits.  Empty files give no line.
    """
    checkpoint_root(spark)
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
             .select(F.input_file_name().alias("file_path"), F.input_file_block_start().alias("split"),
                     F.monotonically_increasing_id().alias("place"),
                     F.regexp_replace("value", r"\r$", "").alias("line")).checkpoint())
    splits = lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file_path", "split",
                           (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(shifts, ["file_path", "split"]).select(
        "file_path", (F.col("place") + F.col("shift")).cast("int").alias("line_number"), "line")


def read_bronze_lines(spark, root: str) -> DataFrame:
    """Landed lines for loading: large files are split over tasks, so a line's
    number in its file is not known (``line_number`` is NULL)."""
    return (spark.read.option("recursiveFileLookup", "true").text(root)
            .select(F.input_file_name().alias("file_path"), F.lit(None).cast("int").alias("line_number"),
                    F.col("value").alias("line")))


def read_bronze(lines: DataFrame, observation=None) -> DataFrame:
    """One record per JSON element of each line: ``file_path, line_number,
    element, record``.  A top-level array gives one record per element; empty,
    blank or malformed lines give none.  With ``observation`` (a Spark
    ``Observation``) the numbers of lines loaded and skipped are collected in
    the same pass as whatever action runs the plan."""
    flagged = lines.withColumn("__ok", is_single_json_value(F.col("line")))
    if observation is not None:
        flagged = flagged.observe(observation, F.count_if(F.col("__ok")).alias("lines_loaded"),
                                  F.count_if(~F.col("__ok")).alias("lines_skipped"))
    valid = flagged.where(F.col("__ok")).drop("__ok")
    value = F.try_parse_json(F.col("line"))
    elements = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    exploded = valid.select("file_path", "line_number", F.posexplode(elements).alias("element", "v"))
    return exploded.select("file_path", "line_number", F.col("element").cast("int").alias("element"),
                           F.to_json("v").alias("record"))


def line_report(lines: DataFrame) -> DataFrame:
    """Lines that gave records and lines that gave none."""
    ok = is_single_json_value(F.col("line"))
    return lines.agg(F.count_if(ok).alias("lines_loaded"), F.count_if(~ok).alias("lines_skipped"))


def _field(obj: Column, name: str) -> Column:
    """The value of top-level key ``name`` matched ignoring case; the exactly
    lower-case key wins when a record has several spellings."""
    matches = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(name))
    return F.coalesce(F.try_element_at(obj, F.lit(name)), F.try_element_at(matches, F.lit(-1))["value"])


def load_raw(records: DataFrame) -> DataFrame:
    """Map each record's top-level keys, ignoring case, onto the raw columns."""
    obj = F.try_variant_get(F.try_parse_json(F.col("record")), "$", "map<string,variant>")

    def text(name: str) -> Column:
        value = _field(obj, name)
        return F.when(F.schema_of_variant(value) != F.lit("VOID"), variant_text(value))

    payload = _field(obj, "payload")
    return records.select(
        "file_path", "line_number", "element",
        text("event_id").alias("event_id"), text("source").alias("source"),
        text("event_type").alias("event_type"),
        F.when(F.schema_of_variant(payload) != F.lit("VOID"), F.to_json(payload)).alias("payload"),
        parse_instant(text("inserted_at")).alias("inserted_at"))


def write_raw(raw: DataFrame, path: str, mode: str = "append") -> None:
    """Write raw events partitioned by type and UTC day, sorted by time.

    Rows are rebalanced by (type, day) first: adaptive execution merges small
    days into one task and splits a type or day with most of the rows over many,
    so the number of files follows the amount of data, not the number of input
    tasks.  Each file is sorted by time.  The partition folders are ``type=`` and ``day=``; ``event_type`` itself stays
    a data column so its exact value (including NULL versus empty) survives
    the round trip.
    """
    laid_out = (raw.select(*RAW_COLUMNS)
                .withColumn("type", F.col("event_type"))
                .withColumn("day", F.to_date("inserted_at")))
    (laid_out.hint("rebalance", "type", "day").sortWithinPartitions("type", "day", "inserted_at")
     .write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("type", "day").parquet(path))


def read_raw(spark, path: str) -> DataFrame:
    """The raw event table, with ``type`` and ``day`` partition columns for pruning."""
    return (spark.read.option("basePath", path).parquet(path))
