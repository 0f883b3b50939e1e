"""Mixing sources into a training set by target weights.

Each source's documents, in a fixed order, form one stream of words that is cut
into blocks of equal length.  The mix has as many words as the corpus.  A
source's target is a number of slots, and each slot falls into one of the
output shards at random; this draws the source counts of every shard from a
multinomial distribution while each source's total stays exact.  A source's
slots map to its blocks through pseudorandom permutations, one for each pass
over the source, and slots and documents meet by joining on source and block.

Everything is DataFrame expressions.  A source holding most of the corpus is
laid out in many lanes and its slots are made in many stretches, so no task
sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.session import checkpoint_root
from cardlake.sources.tables import read_table

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
STRETCH_SLOTS = 65536
WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
LANES = 1024

# Primes above any number of blocks; the multipliers of the permutations.
PRIMES = (100000000000000003, 100000000000000013, 100000000000000019, 100000000000000021)


def word_list(text: Column) -> Column:
    """Words of a text: runs of anything but white space."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """How many words each source gives to the mix.

    ``sizes`` has one row per source with its ``source_size``.  Sources in code
    point order, null last, take the ``weights`` in turn and share all words in
    that proportion, except that none gives more than ``max_passes`` times its
    own size; what such sources leave is shared again among the others.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("weight", F.element_at(table, (F.row_number().over(by_name) - 1) % len(weights) + 1))
              .withColumn("limit", max_passes * F.col("source_size") / F.col("weight")))
    # With the k most limited sources at their ceiling, the others share the
    # rest at one rate per weight; the right k is the first whose rate fits.
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    capped = max_passes * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    rated = ranked.withColumn("rate", (F.sum("source_size").over(everything) - capped) / F.sum("weight").over(after))
    fits = F.when(F.col("rate") <= F.col("limit"), F.struct("limit", "rate"))
    rate = F.min(fits).over(everything)["rate"]
    return (rated.withColumn("rate", rate)
            .select("source", "source_size", F.when(F.col("rate") < F.col("limit"), F.col("rate") * F.col("weight"))
                    .otherwise(max_passes * F.col("source_size")).cast("double").alias("target")))


def laid_out(sized: DataFrame) -> DataFrame:
    """``sized`` with ``start``, the position of the row's first word in its
    source's stream.  Streams follow lanes of hashed ids, then ids."""
    sized = sized.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES)))
    earlier = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = (sized.groupBy("source", "lane").agg(F.sum("size").alias("words"))
             .select(F.col("source").alias("of"), F.col("lane").alias("number"),
                     F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("source", "lane").orderBy("doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sized.withColumn("end", F.sum("size").over(inside))
            .join(lanes, F.col("source").eqNullSafe(F.col("of")) & (F.col("lane") == F.col("number")))
            .withColumn("start", F.col("offset") + F.col("end") - F.col("size"))
            .drop("lane", "of", "number", "offset", "end"))


def drawn_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The slots of the mix: ``shard``, ``source``, ``block`` and how many of
    the block's ``words`` the slot takes.

    A source with n blocks fills slots in passes of n, each pass a permutation
    of its blocks; only the last slot may take part of a block.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.col("target") / F.col("source_size") * blocks
    shards = F.greatest(F.ceil(F.sum(quota).over(Window.partitionBy()) / shard_slots), F.lit(1))
    sources = (targets.where("source_size > 0")
               .select("source", "source_size", blocks.alias("blocks"), quota.alias("quota"), shards.alias("shards")))
    last = F.ceil("quota") - 1
    stretches = sources.withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"),
                                                                   F.expr(f"(ceil(quota) - 1) div {STRETCH_SLOTS}"))))
    first = F.col("stretch") * STRETCH_SLOTS
    slots = (stretches.repartition("source", "stretch")
             .withColumn("slot", F.explode(F.sequence(first, F.least(last, first + STRETCH_SLOTS - 1)))))
    turn = F.expr("slot div blocks")
    prime = F.element_at(F.array(*[F.lit(p).cast("decimal(18,0)") for p in PRIMES]),
                         (F.pmod(F.xxhash64("source", turn), F.lit(len(PRIMES))) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(turn, "source"), F.col("blocks"))
    block = ((F.expr("slot % blocks").cast("decimal(18,0)") * prime + shift) % F.col("blocks")).cast("long")
    share = F.least(F.lit(1.0), F.col("quota") - F.col("slot"))
    slots = slots.select(F.pmod(F.xxhash64("slot", "source"), F.col("shards")).alias("shard"), "source",
                         block.alias("block"), share.alias("share"), "source_size")
    held = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    return slots.select("shard", "source", "block", F.round(held * F.col("share")).cast("long").alias("words"))


def block_pieces(placed: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each block that a row's words lie in; a row without words
    keeps one row with a null ``piece_block``."""
    blocks = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {block_words}"),
                                                  F.expr(f"(start + size - 1) div {block_words}")))
    return placed.withColumn("piece_block", F.explode_outer(blocks))


def _taken(pieces: DataFrame, slots: DataFrame, how: str, block_words: int) -> DataFrame:
    """Pieces joined to the slots that take them, with the taken stretch of the
    row's words as ``skip`` and ``taken``."""
    # Slots are as many as the corpus has blocks, though made from a few rows of
    # targets, which Spark would take as small enough to broadcast.
    slots = slots.withColumnRenamed("source", "slot_source").hint("merge")
    begin = F.col("piece_block") * block_words
    skip = F.greatest(begin - F.col("start"), F.lit(0))
    end = F.least(F.col("size"), begin + F.coalesce("words", F.lit(0)) - F.col("start"))
    return (pieces.join(slots, (F.col("piece_block") == F.col("block"))
                        & F.col("source").eqNullSafe(F.col("slot_source")), how)
            .withColumns({"skip": skip, "taken": F.greatest(end - skip, F.lit(0))}))


def source_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns per row its
    ``size`` in words, its source's ``source_size`` and ``target`` and the
    ``taken`` words, repeats counted.  No row gives more than ``max_passes``
    times its words.  Texts without words take part with size 0; a null source
    is a source; equal rows are separate documents.
    """
    placed, targets = _placed(docs.select("doc_id", "source", "text"), weights, max_passes)
    taken = _taken(block_pieces(placed, block_words), drawn_slots(targets, block_words), "left", block_words)
    totals = (taken.groupBy("row", "doc_id", "source", "size")
              .agg(F.coalesce(F.sum("taken"), F.lit(0)).alias("taken")))
    targets = targets.withColumnRenamed("source", "of")
    return (totals.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mixed_texts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: for every slot the pieces of text it takes, with their
    ``shard``, ``source``, ``block``, ``doc_id``, first word (``skip``) and
    number of words (``taken``).  Input rules are those of ``source_mix``."""
    placed, targets = _placed(docs.select("doc_id", "source", "text"), weights, max_passes)
    # Equal rows are placed one by one but share one text.
    texts = docs.select(*_row_key(), "text").dropDuplicates(["key_a", "key_b"])
    numbers = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))
    words = word_list(F.col("text"))

    def piece(block: Column) -> Column:
        begin = F.greatest(block * block_words - F.col("start"), F.lit(0))
        end = F.least(F.col("size"), (block + 1) * block_words - F.col("start"))
        return F.struct(block.alias("piece_block"), (end - begin).alias("held"),
                        F.array_join(F.slice("words", (begin + 1).cast("int"), (end - begin).cast("int")), " ")
                        .alias("text"))

    pieces = (placed.where("size > 0").join(texts, ["key_a", "key_b"]).withColumn("words", words)
              .select("doc_id", "source", "start", "size", F.inline(F.transform(numbers, piece))))
    taken = _taken(pieces, drawn_slots(targets, block_words), "inner", block_words).where("taken > 0")
    text = F.expr("if(taken = held, text, substring_index(text, ' ', cast(taken as int)))")
    return taken.select("shard", "source", "block", "doc_id", "skip", "taken", text.alias("text"))


def _row_key() -> list[Column]:
    """Two hashes that tell rows with different content apart."""
    row = ["doc_id", "source", "text"]
    return [F.xxhash64(*row).alias("key_a"), F.hash(*row).alias("key_b")]


def _placed(docs: DataFrame, weights: tuple[float, ...], max_passes: int) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(docs.sparkSession)
    # The checkpoint fixes the row numbers, which tell equal rows apart.
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *_row_key(),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return laid_out(sized), source_targets(sizes, weights, max_passes).checkpoint()


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, target and taken words of every document in the default mix."""
    return source_mix(read_table(spark, tables_dir, "documents"))
