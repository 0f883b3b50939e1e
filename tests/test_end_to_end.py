"""Broker messages reach silver through files: landed as bronze JSON lines,
loaded into the raw table, typed; a second incremental load adds nothing."""

import json

from pyspark.sql import functions as F

from cardlake.plans import ingest, raw_load, silver
from cardlake.sources import bronze
from cardlake.sources.messages import read_message_batches
from cardlake.sources.tables import table_path
from cardlake.streaming import ingest as stream_ingest
from tests.helpers import normalized

NOW = "2026-06-01T00:00:00Z"


def test_messages_reach_silver_through_files(spark, sf001, scratch_dir):
    batches = read_message_batches(spark, table_path(sf001, "message_batches"))
    landed = ingest.land_messages(batches, f"{scratch_dir}/bronze", "events", now=NOW,
                                  ingested_at="2026-06-01T01:00:00Z", run_id="e2e")
    lines = bronze.read_bronze_files(spark, f"{scratch_dir}/bronze")
    loaded = raw_load.load_lines_to_raw(lines, f"{scratch_dir}/raw")
    assert loaded.lines_loaded == landed.records and loaded.lines_skipped == 0

    events = ingest.canonicalize_messages(batches, NOW, "e2e")
    want = events.select("event_id", "source", "event_type", "payload",
                         F.col("inserted_at").try_cast("timestamp").alias("inserted_at"))
    got = loaded.table.select(*bronze.RAW_COLUMNS)

    def rows(df):
        return normalized((r.event_id, r.source, r.event_type, json.dumps(json.loads(r.payload), sort_keys=True),
                           r.inserted_at) for r in df.collect())

    assert rows(got) == rows(want)
    for model in ("stg_order_created", "stg_card_catalog_entry_inserted", "stg_manufacturing_batch"):
        built = getattr(silver, model)(got)
        direct = getattr(silver, model)(want)
        assert normalized(map(tuple, built.collect())) == normalized(map(tuple, direct.collect())), model


def test_reloading_landed_files_adds_nothing(spark, sf0001, scratch_dir):
    batches = read_message_batches(spark, table_path(sf0001, "message_batches"))
    ingest.land_messages(batches, f"{scratch_dir}/bronze", "", now=NOW, ingested_at=NOW, run_id="reload")
    for _ in range(2):
        stream_ingest.start_incremental_raw_load(stream_ingest.bronze_file_stream(spark, f"{scratch_dir}/bronze", 5),
                                                 f"{scratch_dir}/raw", f"{scratch_dir}/ck")
        assert spark.read.parquet(f"{scratch_dir}/raw").count() == batches.select(
            F.explode(F.coalesce("messages", "Records"))).count()
