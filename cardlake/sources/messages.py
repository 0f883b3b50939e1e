"""Broker message batches.

A delivery holds a ``messages`` list or, from other brokers, a ``Records``
list.  The ``messages`` list is used whenever it is present, even when
empty; ``Records`` only when ``messages`` is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADERS = T.MapType(T.StringType(), T.StringType())
MESSAGE = T.StructType([
    T.StructField("data", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("basicProperties", T.StructType([T.StructField("headers", HEADERS)])),
    T.StructField("headers", HEADERS),
])
MESSAGE_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("messages", T.ArrayType(MESSAGE)),
    T.StructField("Records", T.ArrayType(MESSAGE)),
])


def read_message_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered batches with their declared schema."""
    return spark.read.schema(MESSAGE_BATCH).parquet(path)


def explode_messages(batches: DataFrame) -> DataFrame:
    """One row per message: ``batch_id, position, data, body, base_headers, top_headers``."""
    chosen = F.when(F.col("messages").isNotNull(), F.col("messages")).otherwise(F.col("Records"))
    rows = batches.select("batch_id", F.posexplode(chosen).alias("position", "m"))
    return rows.select("batch_id", F.col("position").cast("int").alias("position"),
                       F.col("m.data").alias("data"), F.col("m.body").alias("body"),
                       F.col("m.basicProperties.headers").alias("base_headers"),
                       F.col("m.headers").alias("top_headers"))
