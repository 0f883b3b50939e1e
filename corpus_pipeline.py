"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the stage before it kept and returns
documents again, except the last, which returns the finished mix.  ``run``
writes every stage's result as Parquet under the shared checkpoint folder and
reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.decontamination import without_benchmark_passages
from cardlake.llm.mixing import mixed_texts
from cardlake.llm.near_duplicates import near_duplicates
from cardlake.llm.quality import quality_scores
from cardlake.llm.repeated_lines import drop_repeated_lines
from cardlake.session import run_folder
from cardlake.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of a documents table, with ``text`` as the new text."""
    return (docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long"))
            .select(*COLUMNS))


def _with_key(docs: DataFrame) -> DataFrame:
    """Documents with a ``key``: the id, or the text's hash where there is none, so
    that a decision also reaches documents without an id."""
    return docs.select(*COLUMNS, F.coalesce("doc_id", F.xxhash64("text")).alias("key"))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose key is not among the ids of ``dropped``."""
    keys = dropped.select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(keys, "key", "left_anti").select(*COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    keyed = _with_key(docs)
    scores = quality_scores(keyed.select(F.col("key").alias("doc_id"), "text"), read_table(spark, tables_dir, "labels"))
    return _without(keyed, scores.where("predicted = 0"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that ten or more documents share; the first
    occurrence of each stays, so no line is lost to the corpus."""
    return _documents(drop_repeated_lines(docs, keep_first=True), "kept_text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.  Documents without
    words all stay."""
    keyed = _with_key(docs)
    unnamed = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    # Equal texts without an id share a key, so one of them stands for all.
    keyed = keyed.where(~unnamed).unionByName(keyed.where(unnamed).dropDuplicates(["key"]))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    return _without(keyed, groups.where("not kept"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages.  A document that consists of them
    by more than half goes; others lose the passages."""
    return _documents(without_benchmark_passages(docs.select(*COLUMNS), read_table(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts of the training mix, by output shard."""
    return mixed_texts(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the finished mix."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
