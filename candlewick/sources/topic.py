"""The bar topic, as a batch or a stream.

A deployment reads the topic from Kafka (``kafka_options`` holds ``kafka.bootstrap.servers`` and
``subscribe``); offline, the topic is a landed Parquet copy with the Kafka source's columns
(key, value, topic, partition, offset, timestamp, timestampType). Both give the same DataFrame shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.workspace import is_file

TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def read_topic(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None,
               partitions: int | None = None) -> DataFrame:
    """All records of the topic, earliest to latest offset of every partition, as one batch.

    With ``partitions`` the records are dealt to so many tasks before they are decoded. That moves every
    raw record, so it only pays for a small landed copy that is one row group.
    """
    if kafka_options is not None:
        reader = spark.read.format("kafka").options(**kafka_options)
        if partitions:
            reader = reader.option("minPartitions", partitions)  # Kafka splits its offset ranges itself
        return reader.option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
    records = spark.read.parquet(path)
    return records.repartition(partitions) if partitions else records


def read_topic_stream(spark: SparkSession, path: str | None = None, kafka_options: dict | None = None,
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """The topic as a stream from the earliest offset.

    ``path`` is a landed Parquet file or a folder of them. The file source only watches folders, so
    a single file is streamed as its folder filtered to that file's name. From Kafka,
    ``max_offsets_per_trigger`` bounds each micro-batch so a backlog is worked off in steps, and
    ``starting_offsets`` may name an offset for every partition; where the topic no longer holds it, the
    next record held comes first.
    """
    if kafka_options is not None:
        reader = (spark.readStream.format("kafka").options(**kafka_options)
                  .option("startingOffsets", starting_offsets)
                  .option("minPartitions", spark.sparkContext.defaultParallelism))
        if starting_offsets != "earliest":
            reader = reader.option("failOnDataLoss", "false")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def publish_messages(messages: DataFrame, path: str | None = None, kafka_options: dict | None = None,
                     topic: str = "daily_bars") -> None:
    """Write messages (``value`` bytes) to the topic; returns once all are written.

    They have no key, so a popular symbol's bars spread over all partitions. Kafka's batch
    writer returns after every record is acknowledged; offline the messages land as a Parquet folder
    with the source's key/value/topic columns, appended like new records on a topic.
    """
    out = messages.select(F.lit(None).cast("binary").alias("key"), F.col("value"), F.lit(topic).alias("topic"))
    if kafka_options is not None:
        out.write.format("kafka").options(**kafka_options).save()
        return
    out.write.mode("append").parquet(path)
