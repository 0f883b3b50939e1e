"""Documents with equal texts, by a perfect hash of the texts that repeat.

Texts are equal if they are the same once each run of white space is one space.
A text is known by its SHA-256 digest.  The digests of texts already seen go into
minimal perfect hash tables, which give every member a slot of its own with
no empty slots between.  A slot holds the whole digest, the id of the row that
stays and the number of rows.  Digests that are no members may fall into any slot, so a
lookup compares all bytes: members are repeats, the others stand for themselves.

Plan: texts are read once and leave 40 bytes a row.  Tables are built for parts
of the digests and meet the rows of their part in one task.  Texts that more than
1 in ``FREQUENT_SHARE`` rows have are fewer than that, so one table of them goes to
all tasks and their rows are answered where they are.  No task sees more than
that share of the rows through one text, however often it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.blocks import LAST_ID, part_count
from cardlake.llm.words import SPACE_BYTES, mix
from cardlake.session import run_folder
from cardlake.sources.tables import read_table

PART_ROWS = 1 << 18
FREQUENT_SHARE = 10_000

_SPACES = "[" + "".join(f"\\x{byte:02X}" for byte in SPACE_BYTES) + "]+"
_SLOT = np.dtype([("digest", "V32"), ("winner", "<i8"), ("rows", "<i8")])
_ANSWERS = "doc_id long, digest binary, keep_id long, group_size long"


class DigestTable:
    """Minimal perfect hash from digests to their slots.

    Each level is a row of bits.  A digest that is alone on its bit ends there, the
    others try the next level; the number of bits set before a digest's bit
    is its slot.
    """

    def __init__(self, level_sizes: list[int], bits: np.ndarray, slots: np.ndarray):
        self.level_sizes, self.bits, self.slots = level_sizes, bits, slots
        self.before = np.cumsum(bits) - 1

    @classmethod
    def build(cls, entries: np.ndarray) -> DigestTable:
        """A table of entries with distinct digests."""
        halves, left = _halves(entries["digest"]), np.arange(len(entries))
        places, sizes, levels = np.zeros(len(entries), dtype=np.int64), [], []
        while len(left):
            sizes.append(2 * len(left) + 1)
            bit = _level_bits(halves[left], len(sizes), sizes[-1])
            taken = np.bincount(bit, minlength=sizes[-1])
            places[left] = sum(sizes[:-1]) + bit
            left = left[taken[bit] > 1]
            levels.append(taken == 1)
        bits = np.concatenate([np.zeros(0, dtype=bool), *levels])
        return cls(sizes, bits, entries[np.argsort(places)])

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that are no members."""
        halves, left = _halves(digests), np.arange(len(digests))
        slots, start = np.full(len(digests), -1), 0
        for level, size in enumerate(self.level_sizes, 1):
            places = start + _level_bits(halves[left], level, size)
            ends = self.bits[places]
            slots[left[ends]] = self.before[places[ends]]
            left, start = left[~ends], start + size
        if len(self.slots):
            slots[self.slots["digest"][slots] != digests] = -1
        return slots

    def packed(self) -> list:
        return [self.level_sizes, np.packbits(self.bits).tobytes(), self.slots.tobytes()]

    @classmethod
    def unpacked(cls, level_sizes: list[int], bits: bytes, slots: bytes) -> DigestTable:
        unpacked = np.unpackbits(np.frombuffer(bits, np.uint8), count=sum(level_sizes)).astype(bool)
        return cls(level_sizes, unpacked, np.frombuffer(slots, _SLOT))


def _halves(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)[:, :2]


def _level_bits(halves: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(halves[:, 0] + halves[:, 1] * np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)


def _digest_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="V32")


def _entries(table: pa.Table) -> np.ndarray:
    entries = np.empty(table.num_rows, _SLOT)
    entries["digest"] = _digest_array(table["digest"])
    entries["winner"] = table["winner"].fill_null(LAST_ID).to_numpy()
    entries["rows"] = table["rows"].to_numpy()
    return entries


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text, runs of white space as
    one space; a null text is empty.  Written once, so texts are read once."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _SPACES, " ")
    folder = run_folder(docs.sparkSession, "text_digests")
    docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _part(parts: int):
    return F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part")


def digest_tables(seen: DataFrame, parts: int) -> DataFrame:
    """Perfect hash tables of distinct ``digest`` with ``winner`` and ``rows``, one
    for each part of the digests."""

    def build(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
        levels, bits, slots = DigestTable.build(_entries(entries)).packed()
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "level_sizes": pa.array([levels], pa.list_(pa.int64())),
                         "bits": pa.array([bits], pa.binary()), "slots": pa.array([slots], pa.binary())})

    return (seen.select("digest", "winner", "rows", _part(parts)).groupBy("part")
            .applyInArrow(build, "part long, level_sizes array<long>, bits binary, slots binary"))


def _answers(rows: pa.Table | pa.RecordBatch, table: DigestTable, members_only: bool) -> pa.Table:
    slots = table.find(_digest_array(rows.column("digest")))
    member = slots >= 0
    ids = rows.column("doc_id").fill_null(LAST_ID).to_numpy(zero_copy_only=False) if rows.num_rows else np.zeros(0, int)
    winners, sizes = ids.copy(), np.ones(len(ids), dtype=np.int64)
    winners[member], sizes[member] = table.slots["winner"][slots[member]], table.slots["rows"][slots[member]]
    found = pa.table({"doc_id": rows.column("doc_id"), "digest": rows.column("digest"),
                      "keep_id": pa.array(winners, mask=winners == LAST_ID), "group_size": pa.array(sizes)})
    return found.filter(pa.array(member)) if members_only else found


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents with equal texts; of each group the smallest id stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per row of ``docs``: ``doc_id``, the text's ``digest``, the id that stays
    (``keep_id``) and the rows with that text (``group_size``).  Null and empty
    texts are equal to each other.  Rows without an id stay only if no row of
    their group has one; ``keep_id`` is then null.
    """
    digests = text_digests(docs)
    rows = digests.count()
    parts = part_count(docs.sparkSession, rows, PART_ROWS)
    repeated = (digests.groupBy("digest").agg(F.min("doc_id").alias("winner"), F.count(F.lit(1)).alias("rows"))
                .where("rows > 1").checkpoint())
    most = repeated.where(F.col("rows") > rows / FREQUENT_SHARE)
    frequent = DigestTable.build(_entries(pa.Table.from_pylist(
        [{"digest": bytes(r.digest), "winner": r.winner, "rows": r.rows} for r in most.toLocalIterator()],
        pa.schema([("digest", pa.binary()), ("winner", pa.int64()), ("rows", pa.int64())]))))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _answers(batch, frequent, members_only=True).to_batches()

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(frequent.find(_digest_array(batch.column("digest"))) < 0))

    return digests.mapInArrow(answer, _ANSWERS).unionAll(
        matched(digests.mapInArrow(others, digests.schema), digest_tables(repeated, parts), parts))


def matched(digests: DataFrame, tables: DataFrame, parts: int) -> DataFrame:
    """Look rows up in the ``parts`` tables of ``digest_tables``.  Rows that are
    no members keep their own id, with a group of 1."""

    def look_up(rows: pa.Table, table: pa.Table) -> pa.Table:
        packed = table.select(["level_sizes", "bits", "slots"]).to_pylist() or [dict(level_sizes=[], bits=b"", slots=b"")]
        return _answers(rows.combine_chunks(), DigestTable.unpacked(**packed[0]), members_only=False)

    return (digests.select("*", _part(parts)).groupBy("part").cogroup(tables.groupBy("part"))
            .applyInArrow(look_up, _ANSWERS))


def new_texts(docs: DataFrame, history: DataFrame) -> DataFrame:
    """``doc_id`` and ``digest`` of the first document of each text of ``docs``
    that no document of ``history`` has.

    ``history`` is a table of digests as ``text_digests`` writes it; keep it to spare
    later runs the old texts.
    """
    old = history.groupBy("digest").agg(F.min("doc_id").alias("winner"), F.count(F.lit(1)).alias("rows"))
    firsts = text_digests(docs).groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest")
    parts = part_count(docs.sparkSession, history.count(), PART_ROWS)
    # A member's group counts the old rows too, so it is 1 for new texts alone.
    tables = digest_tables(old.withColumn("rows", F.col("rows") + 1), parts)
    return matched(firsts, tables, parts).where("group_size = 1").select("doc_id", "digest")


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts among all documents, with each text's digest."""
    found = exact_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
