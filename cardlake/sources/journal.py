"""Backfill from the historical event journal into bronze.

The window ``since <= inserted_at < until`` is a plain filter on the journal
read, so Spark pushes it into the Parquet scan (row groups outside the window
are skipped) or, for a JDBC journal, into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardlake.functions.clock import now_column
from cardlake.functions.times import iso_utc_text
from cardlake.session import checkpoint_root
from cardlake.sources.bronze import write_bronze

BACKFILL_SOURCE = "backfill"
BACKFILL_COLUMNS = ["journal_id", "event_id", "source", "event_type", "payload", "inserted_at"]


def journal_window(journal: DataFrame, since=None, until=None) -> DataFrame:
    rows = journal.where(F.col("inserted_at").isNotNull())
    if since is not None:
        rows = rows.where(F.col("inserted_at") >= now_column(since))
    if until is not None:
        rows = rows.where(F.col("inserted_at") < now_column(until))
    return rows


def backfill_records(journal: DataFrame, since=None, until=None) -> DataFrame:
    """Canonical backfill records for the journal rows in the window."""
    return journal_window(journal, since, until).select(
        "journal_id", "event_id", F.lit(BACKFILL_SOURCE).alias("source"), "event_type", "payload",
        iso_utc_text(F.col("inserted_at")).alias("inserted_at"))


def backfill_journal(journal: DataFrame, bronze_root: str, since=None, until=None,
                     ingested_at=None) -> DataFrame:
    """Write the window's records to bronze with one ingestion time, and return them."""
    records = backfill_records(journal, since, until)
    write_bronze(records, bronze_root, now_column(ingested_at))
    return records


class Repaired:
    """The journal events a repair landed, and its report: how many there were
    and how many journal rows have no id to look for."""

    def __init__(self, events: DataFrame, landed: int, without_id: int):
        self.events = events
        self.landed = landed
        self.without_id = without_id


def repair_raw_gaps(journal: DataFrame, raw: DataFrame, bronze_root: str, ingested_at=None) -> Repaired:
    """Land the journal events whose id is nowhere in the raw table.

    Ids compare exactly.  Repeated journal rows of a missing event all land.  The
    missing rows are fixed in the checkpoint folder before they are written, so
    they stay the same once the raw table has been loaded with them.
    """
    checkpoint_root(journal.sparkSession)
    known = raw.where(F.col("event_id").isNotNull()).select("event_id").distinct()
    missing = (journal.where(F.col("event_id").isNotNull()).join(known, "event_id", "left_anti")
               .withColumn("source", F.lit(BACKFILL_SOURCE)).select(*BACKFILL_COLUMNS).checkpoint())
    written = Observation("repaired")
    write_bronze(missing.observe(written, F.count(F.lit(1)).alias("events"))
                 .withColumn("inserted_at", iso_utc_text(F.col("inserted_at"))), bronze_root, now_column(ingested_at))
    return Repaired(missing, written.get["events"], journal.where(F.col("event_id").isNull()).count())


def read_journal_jdbc(spark, url: str, table: str, properties: dict[str, str],
                      lower_id: int, upper_id: int, partitions: int) -> DataFrame:
    """The journal table of a relational database, read in ``partitions``
    parallel slices of ``journal_id``.  Filters applied to the result (such as
    the backfill window on ``inserted_at``) are pushed into each slice's SQL
    by Spark's JDBC source."""
    return spark.read.jdbc(url, table, column="journal_id", lowerBound=lower_id, upperBound=upper_id,
                           numPartitions=partitions, properties=properties)
