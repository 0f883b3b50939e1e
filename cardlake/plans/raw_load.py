"""Loading landed bronze lines into the raw event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from cardlake.sources import bronze


class Loaded:
    """The written raw table (read back) and the line counts of the load."""

    def __init__(self, table: DataFrame, lines_loaded: int, lines_skipped: int):
        self.table = table
        self.lines_loaded = lines_loaded
        self.lines_skipped = lines_skipped


def load_lines_to_raw(lines: DataFrame, path: str, mode: str = "errorifexists") -> Loaded:
    """Parse lines into records, map them onto raw columns, write the raw table
    partitioned by type and day, and report lines loaded and skipped."""
    counts = Observation("bronze_lines")
    records = bronze.load_raw(bronze.read_bronze(lines, counts))
    bronze.write_raw(records, path, mode)
    table = bronze.read_raw(lines.sparkSession, path)
    return Loaded(table, counts.get["lines_loaded"], counts.get["lines_skipped"])
