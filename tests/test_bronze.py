"""Bronze scanning and raw loading against a plain-Python statement of the
rules, and the raw table written partitioned and read back."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlake.plans import raw_load
from cardlake.sources import bronze
from cardlake.sources.tables import read_table, table_path

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$")


def _strict(name):
    raise ValueError(name)


def records_of(line):
    try:
        value = json.loads(line, parse_constant=_strict)
    except ValueError:
        return []
    return list(value) if isinstance(value, list) else [value]


def instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    fixed = re.sub(r"(\.\d{6})\d+", r"\1", text.replace("z", "Z").replace("Z", "+00:00").replace("t", "T"))
    if re.search(r"[+-]\d{4}$", fixed):
        fixed = fixed[:-2] + ":" + fixed[-2:]
    try:
        value = dt.datetime.fromisoformat(fixed)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def raw_row(record):
    if not isinstance(record, dict):
        return (None, None, None, None, None)
    lowered = {}
    for key, value in record.items():
        if key.lower() not in lowered or key == key.lower():
            lowered[key.lower()] = value

    def text(name):
        v = lowered.get(name)
        return None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    payload = lowered.get("payload")
    return (text("event_id"), text("source"), text("event_type"),
            None if payload is None else json.dumps(payload, sort_keys=True), instant(lowered.get("inserted_at")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_and_raw_rows_follow_the_rules(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = pq.read_table(table_path(tables, "bronze_lines")).to_pylist()
    want = {}
    for line in lines:
        for i, rec in enumerate(records_of(line["line"])):
            want[(line["file_path"], line["line_number"], i)] = rec
    records = bronze.read_bronze(read_table(spark, tables, "bronze_lines"))
    got = {(r.file_path, r.line_number, r.element): json.loads(r.record) for r in records.collect()}
    assert got == want
    raw = bronze.load_raw(records).collect()
    assert len(raw) == len(want)
    for r in raw:
        expect = raw_row(want[(r.file_path, r.line_number, r.element)])
        payload = None if r.payload is None else json.dumps(json.loads(r.payload), sort_keys=True)
        assert (r.event_id, r.source, r.event_type, payload, r.inserted_at) == expect


def test_skipped_lines_are_reported(spark, sf0001):
    lines = read_table(spark, sf0001, "bronze_lines")
    counts = bronze.line_report(lines).first()
    total = lines.count()
    assert counts.lines_loaded + counts.lines_skipped == total
    valid = sum(1 for r in lines.collect() if records_of(r.line))
    assert counts.lines_loaded == valid


def test_raw_table_round_trip(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "bronze_lines")
    loaded = raw_load.load_lines_to_raw(lines, f"{scratch_dir}/raw")
    expect = bronze.load_raw(bronze.read_bronze(lines)).select(*bronze.RAW_COLUMNS)
    back = loaded.table.select(*bronze.RAW_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expect.collect()), key=repr)
    report = bronze.line_report(lines).first()
    assert (loaded.lines_loaded, loaded.lines_skipped) == (report.lines_loaded, report.lines_skipped)
    folders = [p for p in os.listdir(f"{scratch_dir}/raw") if p.startswith("type=")]
    assert folders and all(os.listdir(f"{scratch_dir}/raw/{p}")[0].startswith("day=") for p in folders)


def test_files_are_read_with_line_numbers(spark, scratch_dir):
    # Made-up landed files: an array line, a blank line and a truncated line.
    os.makedirs(f"{scratch_dir}/b/source=s/type=t")
    with open(f"{scratch_dir}/b/source=s/type=t/one.json", "w") as fh:
        fh.write('{"event_id":"1"}\n[{"event_id":"2"},{"EVENT_ID":"3"}]\n\n{"event_id":\n')
    lines = bronze.read_bronze_files(spark, f"{scratch_dir}/b")
    assert [(r.line_number, r.line) for r in lines.orderBy("line_number").collect()][:2] == [
        (1, '{"event_id":"1"}'), (2, '[{"event_id":"2"},{"EVENT_ID":"3"}]')]
    raw = bronze.load_raw(bronze.read_bronze(lines)).orderBy("line_number", "element")
    assert [(r.line_number, r.element, r.event_id) for r in raw.collect()] == [(1, 0, "1"), (2, 0, "2"), (2, 1, "3")]


def test_line_numbers_of_a_file_read_by_several_tasks(spark, scratch_dir):
    texts = {"long": [f"{i}:" + "x" * (i * 37 % 300) for i in range(400)], "gaps": ["", "a\r", "", "b"], "none": []}
    os.makedirs(f"{scratch_dir}/files")
    for name, lines in texts.items():
        with open(f"{scratch_dir}/files/{name}", "w", newline="") as file:
            file.write("\n".join(lines) + ("\n" if name == "long" else ""))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = bronze.read_bronze_files(spark, f"{scratch_dir}/files").collect()
        tasks = spark.read.text(f"{scratch_dir}/files").select(F.spark_partition_id()).distinct().count()
        assert tasks > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    want = [(name, i, line.rstrip("\r")) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
    assert sorted((os.path.basename(r.file_path), r.line_number, r.line) for r in rows) == sorted(want)
