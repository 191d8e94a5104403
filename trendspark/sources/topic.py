"""Topic sources and sinks.

The jobs read a topic either from Kafka (``format="kafka"``, with the usual
``kafka.bootstrap.servers`` and ``subscribe`` options) or from a folder of
Parquet files holding the record columns ``key, value, topic, partition,
offset, timestamp`` -- the same shape Spark's Kafka source produces once key
and value are cast to strings.  Both work in batch and as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark import schemas

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                     "partition", "offset", "timestamp")


def read_topic(spark: SparkSession, path_or_topic: str, fmt: str = "parquet",
               stream: bool = False, **options: str) -> DataFrame:
    """Read topic records in batch or as a stream."""
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        df = reader.format("kafka").option("subscribe", path_or_topic).options(**options).load()
        return _kafka_columns(df)
    df = reader.format(fmt).schema(schemas.TOPIC_RECORD).options(**options).load(path_or_topic)
    return df.select(*RECORD_COLUMNS)


def write_topic(records: DataFrame, path_or_topic: str, fmt: str = "parquet",
                **options: str) -> None:
    """Publish ``key``, ``value`` (and for file topics ``partition`` and
    ``timestamp``) in batch.

    Spark's Kafka sink takes no record timestamp, so readers recover event
    time from field 4 of the value.
    """
    if fmt == "kafka":
        (records.select("key", "value", *(["partition"] if "partition" in records.columns else []))
         .write.format("kafka").option("topic", path_or_topic).options(**options).save())
        return
    records.write.mode("append").format(fmt).options(**options).save(path_or_topic)
