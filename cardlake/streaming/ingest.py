"""Streaming ingestion: broker batches to bronze, and bronze files to raw.

Broker batches go through Spark's file sink, whose commit log under the output
folder makes each micro-batch's files visible exactly once; readers of the folder
see only committed files.  The raw load writes each micro-batch as one version of
the raw table and records the bronze files it has loaded in its checkpoint.  In
both, a stop and restart neither loses nor repeats a finished micro-batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.text import path_segment
from cardlake.functions.times import iso_utc_text
from cardlake.plans.ingest import canonicalize_messages
from cardlake.sources import bronze
from cardlake.sources.messages import MESSAGE_BATCH
from cardlake.streaming.runner import ALL_FILES, run, start_foreach_batch
from cardlake.streaming.tables import KeyedChangelog, VersionedTable

BUNDLED_LINE = "file_path string, line_number int, line string"
LOADED_FILE = "file_path string, landed_in string"
RAW_ROW = "event_id string, source string, event_type string, payload string, inserted_at timestamp"


def message_batch_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered batches as a stream, read with their declared schema."""
    return (spark.readStream.schema(MESSAGE_BATCH)
            .option("maxFilesPerTrigger", files_per_trigger or ALL_FILES).parquet(folder))


def bronze_lines_of(batches: DataFrame, run_id: str) -> DataFrame:
    """Canonical events as partition values and one JSON line each; the
    micro-batch time is both the default event time and the ingestion time."""
    clock = F.current_timestamp()
    events = canonicalize_messages(batches, now=clock, run_id=run_id)
    return events.select(
        path_segment(F.col("source")).alias("source"), path_segment(F.col("event_type")).alias("type"),
        F.date_format(clock, "yyyy-MM-dd").alias("dt"), F.date_format(clock, "HH").alias("hour"),
        bronze.canonical_line(F.col("event_id"), F.col("source"), F.col("event_type"), F.col("payload"),
                              F.col("inserted_at"), iso_utc_text(clock),
                              lineage={"batch_id": F.col("batch_id"), "position": F.col("position")}
                              ).alias("value"))


def start_broker_ingest(batches: DataFrame, bronze_root: str, checkpoint: str, trigger=None):
    """Append every message of the stream to bronze as one JSON line.

    Ids generated for messages without one derive from the checkpoint folder,
    batch id and position, so a replayed micro-batch regenerates the same ids.
    """
    run_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    query = (bronze_lines_of(batches, run_id).writeStream.format("text")
             .partitionBy(*bronze.PARTITION_COLUMNS)
             .option("path", bronze_root).option("checkpointLocation", checkpoint)
             .trigger(**(trigger or {"availableNow": True})).start())
    if trigger is None or trigger.get("availableNow"):
        query.awaitTermination()
    return query


def bronze_file_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of landed bronze files as a stream; large files are split over tasks."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger or ALL_FILES)
            .option("recursiveFileLookup", "true").text(folder)
            .select(F.input_file_name().alias("file_path"), F.lit(None).cast("int").alias("line_number"),
                    F.col("value").alias("line")).withColumn("landed_in", F.col("file_path")))


def bronze_bundle_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of bronze files that land bundled: text files with a JSON object for each
    line, which names its ``file_path`` and ``line_number``.  A bundle holds bronze files
    whole.  A line that names no file belongs to the bundle itself."""
    return (spark.readStream.schema(BUNDLED_LINE).option("maxFilesPerTrigger", files_per_trigger or ALL_FILES)
            .json(folder).withColumn("landed_in", F.col("_metadata.file_path"))
            .withColumn("file_path", F.coalesce("file_path", "landed_in")))


def raw_rows_of(lines: DataFrame) -> DataFrame:
    """Raw event rows of bronze lines (the same rules as the batch load)."""
    records = bronze.load_raw(bronze.read_bronze(lines))
    return (records.select(*bronze.RAW_COLUMNS)
            .withColumn("type", F.col("event_type")).withColumn("day", F.to_date("inserted_at")))


def loaded_files(checkpoint: str) -> KeyedChangelog:
    """The bronze files that a raw load has taken, with the file each of them landed in."""
    return KeyedChangelog(f"{checkpoint.rstrip('/')}/loaded_files", ["file_path"], "landed_in")


def new_files(lines: DataFrame, loaded: KeyedChangelog, version: int) -> DataFrame:
    """Files of a micro-batch that no earlier one has loaded.  Of the earlier files only
    those that land again are kept for the comparison, so the record is not shuffled."""
    files = lines.select("file_path", "landed_in").distinct()
    if version == 0:
        return files
    earlier = loaded.read(lines.sparkSession, LOADED_FILE, version - 1).select("file_path")
    return files.join(earlier.join(files, "file_path", "left_semi"), "file_path", "left_anti")


def raw_load_batch(raw: VersionedTable, loaded: KeyedChangelog):
    """Append the files of a micro-batch that are new.

    They are recorded before their rows are written.  A micro-batch repeated after a
    failure finds its own record and writes the same files, unless they are there.
    Rows are rebalanced by type and day before the write, so the number of files
    follows the amount of data, not the number of tasks.
    """
    def handle(batch: DataFrame, version: int) -> None:
        lines = batch.persist()
        try:
            if not loaded.has(batch.sparkSession, version):
                loaded.merge(new_files(lines, loaded, version), version, LOADED_FILE)
            chosen = loaded.read(batch.sparkSession, LOADED_FILE, version, version)
            rows = raw_rows_of(lines.join(chosen, ["file_path", "landed_in"], "left_semi"))
            raw.write_version(rows.hint("rebalance", "type", "day"), version, ["type", "day"])
        finally:
            lines.unpersist()
    return handle


def start_incremental_raw_load(lines: DataFrame, raw_root: str, checkpoint: str, trigger=None):
    """Append newly landed bronze files to the raw table, each file once.

    ``lines`` has the columns of ``bronze_file_stream``.  The checkpoint records every
    ``file_path`` loaded, so a rerun or restart skips it, also when it lands again in
    another bundle.
    """
    handler = raw_load_batch(VersionedTable(raw_root), loaded_files(checkpoint))
    return run(start_foreach_batch(lines, handler, checkpoint, trigger), trigger)


def loaded_raw_events(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw events of all finished micro-batches, with ``type`` and ``day`` for pruning."""
    folders = [piece.path for piece in VersionedTable(raw_root).pieces(spark)]
    if not folders:
        return spark.createDataFrame([], f"{RAW_ROW}, type string, day date")
    return spark.read.schema(RAW_ROW).option("basePath", raw_root).parquet(*folders).drop("v")


def landed_messages(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Committed bronze lines of a streamed folder as delivered messages:
    ``batch_id, position`` (delivery lineage kept in each line) and the
    canonical ``source, event_type, payload, inserted_at``."""
    lines = spark.read.text(bronze_root)
    fields = F.from_json("value", "batch_id bigint, position int, source string, event_type string, "
                                  "payload string, inserted_at string")
    return lines.select(fields.alias("e")).select("e.batch_id", "e.position", "e.source", "e.event_type",
                                                  "e.payload", "e.inserted_at")
