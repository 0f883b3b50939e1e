"""Compaction; all lines and paths are made up for the tests."""

from collections import Counter

from cardlake.plans import jobs
from cardlake.sources.compaction import compact_lines, compacted_lines

LINES = "file_path string, line string"


def folder(path):
    return path[:path.rfind("/") + 1]


def by_folder(rows):
    return Counter((folder(r.file_path), r.line) for r in rows)


def test_folders_keep_every_line(spark, scratch_dir):
    deep = "lake/source=a b+c/type=x%3Ay/"
    rows = [(f"{deep}f{i}", '{"a": %d}' % (i % 7)) for i in range(60)] + [
        (f"{deep}f1", ""), (f"{deep}f1", ""), (f"{deep}f2", '{"cut'), ("lake/source=é/type=z/f", "  é "),
        ("no levels/f", "x"), ("plain", "y"), ("lake/source=big/type=z/f", "z" * 900)] + [
        (f"lake/source=big/type=z/f{i}", f"{i:0100}") for i in range(400)]
    table = spark.createDataFrame(rows, LINES)
    report = {r.folder: r for r in compact_lines(table, scratch_dir, 10_000).collect()}
    written = compacted_lines(spark, scratch_dir)
    assert sum(r.line_count for r in report.values()) == len(rows)
    assert by_folder(written.collect()) == Counter((folder(path), line) for path, line in rows)
    assert (report[deep].files_before, report[deep].files_after, report[""].files_after) == (60, 1, 1)
    assert report["lake/source=big/type=z/"].files_after == 4

    again = {r.folder: r for r in compact_lines(written, f"{scratch_dir}/again", 10_000).collect()}
    assert ({name: (r.line_count, r.byte_count) for name, r in report.items()}
            == {name: (r.line_count, r.byte_count) for name, r in again.items()})
    assert compact_lines(table.limit(0), f"{scratch_dir}/none").count() == 0


def test_sample_lines(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/bronze_lines.parquet").collect()
    report = jobs.compact_bronze(spark, sf0001).collect()
    sizes = Counter()
    for r in source:
        sizes[folder(r.file_path)] += len(r.line.encode())
    assert {r.folder: r.byte_count for r in report} == dict(sizes)
    assert {r.files_after for r in report} == {1} and sum(r.line_count for r in report) == len(source)
