"""Live ingestion: broker messages to canonical events to bronze JSON lines.

Every step is a column expression over one row per message, so the whole
path from delivered batch to written line is a single narrow stage with no
shuffle.  The steps, in order:

1. merge headers: ``basicProperties.headers`` overlaid by top-level headers,
   a top-level key winning even with an empty value;
2. extract the body: base64 ``data`` when present, else ``body`` as UTF-8;
3. parse the payload: the body when it is UTF-8 holding exactly one JSON
   value other than null, else ``{"_encoding":"base64","data":...}``;
4. resolve ``event_id``: the first value that counts (not NULL, "", 0,
   false, [] or {}) of header, payload ``event_id``, payload ``id``, else a
   generated id;
5. resolve ``source``, ``event_type`` and ``inserted_at``: header, payload,
   else ``unknown`` or the clock.

Generated ids are derived from the run id, batch id and position, so
recomputing a plan (for instance after a lost executor) reproduces them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardlake.functions.binary import decode_base64, encode_base64, utf8_text
from cardlake.functions.clock import now_column
from cardlake.functions.json_values import (as_object, single_json_value, variant_text,
                                            variant_truthy)
from cardlake.functions.text import path_segment
from cardlake.functions.times import iso_utc_text
from cardlake.sources.messages import explode_messages

EMPTY_HEADERS = "cast(map() as map<string,string>)"
CANONICAL_COLUMNS = ["batch_id", "position", "event_id", "source", "event_type", "payload", "inserted_at"]


def merge_headers(messages: DataFrame) -> DataFrame:
    base = F.coalesce(F.col("base_headers"), F.expr(EMPTY_HEADERS))
    top = F.coalesce(F.col("top_headers"), F.expr(EMPTY_HEADERS))
    kept = F.map_filter(base, lambda k, v: ~F.map_contains_key(top, k))
    return messages.withColumn("headers", F.map_concat(kept, top))


def extract_body(messages: DataFrame) -> DataFrame:
    decoded = decode_base64(F.col("data"))
    empty = F.lit(bytearray())
    body = (F.when(F.col("data").isNotNull(), F.coalesce(decoded, empty))
            .when(F.col("body").isNotNull(), F.encode(F.col("body"), "UTF-8"))
            .otherwise(empty))
    return (messages.withColumn("body_bytes", body)
            .withColumn("data_invalid", F.col("data").isNotNull() & decoded.isNull()))


def parse_payload(messages: DataFrame) -> DataFrame:
    """Add ``payload_value`` (VARIANT), ``payload`` (JSON text) and ``parsed``."""
    value = single_json_value(utf8_text(F.col("body_bytes")))
    wrapper = F.to_json(F.struct(F.lit("base64").alias("_encoding"),
                                 encode_base64(F.col("body_bytes")).alias("data")))
    with_value = messages.withColumn("payload_value", value)
    return (with_value
            .withColumn("parsed", F.col("payload_value").isNotNull())
            .withColumn("payload", F.when(F.col("parsed"), F.to_json("payload_value")).otherwise(wrapper))
            .withColumn("payload_value", F.coalesce(F.col("payload_value"), F.parse_json(wrapper))))


def _header(name: str) -> Column:
    value = F.try_element_at(F.col("headers"), F.lit(name))
    return F.when(value != F.lit(""), value)


def _payload_field(name: str) -> Column:
    value = F.try_element_at(as_object(F.col("payload_value")), F.lit(name))
    return F.when(variant_truthy(value), variant_text(value))


def generated_id(run_id: str, purpose: str = "event") -> Column:
    """A UUID-shaped id from the run id, batch id and position (and what the id
    is for), so recomputing a task reproduces it."""
    digest = F.sha2(F.concat_ws(":", F.lit(purpose), F.lit(run_id), F.col("batch_id").cast("string"),
                                F.col("position").cast("string")), 256)
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)


def resolve_event_id(messages: DataFrame, run_id: str | None = None) -> DataFrame:
    run_id = run_id or uuid.uuid4().hex
    found = F.coalesce(_header("event_id"), _payload_field("event_id"), _payload_field("id"))
    return (messages.withColumn("generated", found.isNull())
            .withColumn("event_id", F.coalesce(found, generated_id(run_id))))


def resolve_metadata(messages: DataFrame, now=None) -> DataFrame:
    clock = iso_utc_text(now_column(now))
    out = messages
    for name, default in (("source", F.lit("unknown")), ("event_type", F.lit("unknown")),
                          ("inserted_at", clock)):
        out = out.withColumn(name, F.coalesce(_header(name), _payload_field(name), default))
    return out


def canonical_steps(batches: DataFrame, now=None, run_id: str | None = None) -> DataFrame:
    """All steps, keeping the intermediate columns."""
    messages = explode_messages(batches)
    return resolve_metadata(resolve_event_id(parse_payload(extract_body(merge_headers(messages))), run_id), now)


def canonicalize_messages(batches: DataFrame, now=None, run_id: str | None = None) -> DataFrame:
    """One canonical event per message."""
    return canonical_steps(batches, now, run_id).select(*CANONICAL_COLUMNS)


def bronze_folder(prefix: str, source: Column, event_type: Column, ingested_at: Column) -> Column:
    """``prefix/source=S/type=T/dt=YYYY-MM-DD/hour=HH/`` from sanitised values and
    the ingestion hour in UTC; the prefix loses outer slashes and may be empty."""
    clean = prefix.strip("/")
    return F.concat(F.lit(f"{clean}/" if clean else ""),
                    F.lit("source="), path_segment(source), F.lit("/type="), path_segment(event_type),
                    F.lit("/dt="), F.date_format(ingested_at, "yyyy-MM-dd"),
                    F.lit("/hour="), F.date_format(ingested_at, "HH"), F.lit("/"))


def bronze_partition_path(batches: DataFrame, prefix: str, ingested_at, now=None) -> DataFrame:
    events = canonicalize_messages(batches, now)
    return events.select("batch_id", "position",
                         bronze_folder(prefix, F.col("source"), F.col("event_type"),
                                       now_column(ingested_at)).alias("path"))


def ingest_manifest(batches: DataFrame, prefix: str, now=None, ingested_at=None,
                    run_id: str | None = None) -> DataFrame:
    """Dry run: each canonical record with the key it would be written to."""
    run_id = run_id or uuid.uuid4().hex
    events = canonicalize_messages(batches, now, run_id)
    folder = bronze_folder(prefix, F.col("source"), F.col("event_type"), now_column(ingested_at))
    key = F.concat(folder, F.lit("part-"), generated_id(run_id, "file"), F.lit(".json"))
    return events.select("batch_id", "position", "source", "event_type", "payload", "inserted_at",
                         key.alias("target_key"))


def run_clock() -> dt.datetime:
    """One ingestion time for a run, fixed on the Spark driver."""
    return dt.datetime.now(dt.timezone.utc)


class Landed:
    """Result of landing messages: the landed rows and their count."""

    def __init__(self, events: DataFrame, records: int):
        self.events = events
        self.records = records


def land_messages(batches: DataFrame, root: str, prefix: str, now=None, ingested_at=None,
                  run_id: str | None = None) -> Landed:
    """Canonicalise, write one JSON line per message under its bronze folder,
    and return the landed rows (with ``ingested_at`` and ``bronze_path``).

    The plan is deterministic for a given run id and clock, so the returned
    rows equal what was written even when recomputed.
    """
    from cardlake.sources.bronze import write_bronze

    run_id = run_id or uuid.uuid4().hex
    clock = now_column(ingested_at)
    events = canonicalize_messages(batches, now, run_id)
    written = Observation("landed")
    clean = prefix.strip("/")
    write_bronze(events.observe(written, F.count(F.lit(1)).alias("records")),
                 f"{root.rstrip('/')}/{clean}" if clean else root, clock)
    landed = events.select(*CANONICAL_COLUMNS, iso_utc_text(clock).alias("ingested_at"),
                           bronze_folder(prefix, F.col("source"), F.col("event_type"), clock).alias("bronze_path"))
    return Landed(landed, written.get["records"])
