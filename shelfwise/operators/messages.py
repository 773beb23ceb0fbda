"""Keyed JSON messages for a change set, and the outbox they are written to.

Each changed target becomes one message: a string key (the key parts joined with no
separator), a JSON value and a header list that carries a delete mark. Encoding is a
single projection, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
DELETE_HEADER = ("_operation_", "del")
JSON_OPTIONS = {"ignoreNullFields": "false"}


def message_key(parts: Sequence[str]) -> Column:
    return F.concat(*[F.col(p).cast("string") for p in parts])


def delete_headers(is_delete: Column) -> Column:
    """One ``_operation_ = del`` header when the row deletes its target, else none."""
    mark = F.array(F.struct(F.lit(DELETE_HEADER[0]).alias("key"), F.encode(F.lit(DELETE_HEADER[1]), "UTF-8").alias("value")))
    return F.when(is_delete, mark).otherwise(F.array().cast(HEADER_TYPE)).cast(HEADER_TYPE)


def day_stamp(day) -> Column:
    """A plan date written as ``yyyy-MM-dd'T'00:00:00``."""
    return F.date_format(F.lit(day).cast("date"), "yyyy-MM-dd'T'00:00:00")


def encode_target_messages(delta: DataFrame, batch_id: str, today, author: str,
                           key_parts: Sequence[str] = ("type_id", "store_id", "product_id"),
                           keep: Sequence[str] = ()) -> DataFrame:
    """Fixed-target layout: quantity truncated to a whole number, delete mark on an exact zero.

    ``delta`` needs ``type_id``, ``store_id``, ``product_id``, ``new_quantity`` and
    ``over_capacity``. Columns named in ``keep``, such as the topic, stay beside the message.
    """
    is_delete = F.col("new_quantity") == 0
    value = F.to_json(
        F.struct(
            F.lit(author).alias("author"),
            F.col("type_id"),
            F.lit(batch_id).alias("batch_id"),
            F.col("new_quantity").cast("long").alias("quantity"),
            F.col("type_id").alias("basis"),
            day_stamp(today).alias("date"),
            is_delete.alias("is_delete"),
            F.col("over_capacity"),
            F.col("product_id"),
            F.col("store_id"),
        ),
        JSON_OPTIONS,
    )
    return delta.select(
        message_key(key_parts).alias("key"),
        value.alias("value"),
        delete_headers(is_delete).alias("headers"),
        *keep,
    )


@dataclass(frozen=True)
class MessageLayout:
    """How rows become messages: the columns that make the key, in order, and the JSON fields with what fills them.

    A field's value is a column, or the name of one. Nulls are written, not left out."""

    key: Sequence[str | Column]
    value: Mapping[str, str | Column]
    topic: str | None = None

    def encode(self, rows: DataFrame) -> DataFrame:
        """One message per row, in a single projection: ``topic`` if there is one, ``key`` and ``value``."""
        as_column = lambda c: F.col(c) if isinstance(c, str) else c
        value = F.to_json(F.struct(*[as_column(c).alias(name) for name, c in self.value.items()]), JSON_OPTIONS)
        topic = [F.lit(self.topic).alias("topic")] if self.topic else []
        return rows.select(*topic, F.concat(*[as_column(c).cast("string") for c in self.key]).alias("key"), value.alias("value"))


def time_stamp(day: str | Column) -> Column:
    """A date or time written as ``yyyy-MM-dd'T'HH:mm:ss``."""
    return F.date_format(day, "yyyy-MM-dd'T'HH:mm:ss")


def send(messages: DataFrame, path: str, batch_id: str) -> DataFrame:
    """Write a batch to the outbox and return the messages that it holds for the batch. A rerun replaces them."""
    spark: SparkSession = messages.sparkSession
    write_outbox(messages, path, batch_id)
    return spark.read.schema(messages.schema).parquet(f"{path}/batch_id={batch_id}")


def write_outbox(messages: DataFrame, path: str, batch_id: str) -> None:
    """Write a batch of messages to the outbox, replacing only that batch.

    A batch is a partition of the outbox and is written as a whole, so a rerun leaves nothing of the batch's earlier
    messages, even if it has none itself. That makes publishing idempotent when a job is retried after an executor loss.
    """
    messages.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def write_to_message_bus(messages: DataFrame, servers: str) -> None:
    """Send ``topic, key, value, headers`` rows with Spark's Kafka writer.

    Needs the Kafka connector on the classpath; without it use :func:`write_outbox`.
    """
    (
        messages.select("topic", "key", "value", "headers")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("includeHeaders", "true")
        .save()
    )
