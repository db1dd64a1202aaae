"""Broker messages: reading a topic, decoding its JSON bodies, encoding rows back.

A topic is read either from Kafka (``read_topic``) or from a landed copy of it, a Parquet
dataset with the broker envelope ``kafka_partition, msg_offset, msg_key, msg_value,
broker_ts``. Both give the same columns, so decoding and cleaning do not care which one
feeds them, in batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.common import global_row_number
from fleetpulse.schemas import MESSAGES, RAW_EXPENSE, RAW_TELEMETRY
from fleetpulse.session import use_utc
from fleetpulse.sources.sinks import table_exists

FILES_PER_BATCH = 500  # landed files that one micro-batch takes in at most
_ENVELOPE = ["kafka_partition", "msg_offset", "broker_ts"]


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating lost offsets.

    A topic has few partitions (three for telemetry), so each micro-batch's offset ranges
    are split into at least ``min_partitions`` Spark partitions (default: the cluster's
    task slots) and decoding runs on every executor. Needs the Kafka connector on the
    classpath. The columns are renamed to the landed message layout.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .option("minPartitions", str(min_partitions or spark.sparkContext.defaultParallelism))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def read_landed_topic(
    spark: SparkSession,
    folder: str,
    name: str,
    streaming: bool = False,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
    spread: bool = True,
) -> DataFrame:
    """A landed topic: the Parquet file or folder ``<name>.parquet`` in ``folder``.

    As a stream, each new file of it is picked up once; the checkpoint remembers which. A
    backlog is taken in batches of ``max_files_per_trigger`` files. A landed file is one unsplittable scan task, so with ``spread`` each micro-batch is
    hash-partitioned by broker position over the task slots before it is decoded.
    """
    use_utc(spark)
    if not streaming:
        return spread_messages(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
    reader = spark.readStream.schema(MESSAGES).option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    # As a pattern (of one name), because a stream takes a single file only by a pattern.
    stream = reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")
    if spread:
        stream = stream.repartition(spark.sparkContext.defaultParallelism, "kafka_partition", "msg_offset")
    return stream


def spread_messages(msgs: DataFrame) -> DataFrame:
    """Spread a landed topic over the cluster when it arrives in fewer scan partitions
    than there are task slots.

    Decoding JSON is the expensive step of every telemetry job. A topic landed as a few
    large unsplittable files would otherwise be decoded by a handful of tasks. Large
    inputs already scan in many partitions and are left alone. Messages are hashed on their unique broker
    position, which keeps the placement deterministic when a task is retried.
    """
    slots = msgs.sparkSession.sparkContext.defaultParallelism
    if msgs.rdd.getNumPartitions() >= slots:
        return msgs
    return msgs.repartition(slots, "kafka_partition", "msg_offset")


def parse_once(df: DataFrame, parsed, name: str) -> DataFrame:
    """Add the value of an expensive expression (a JSON parse) as column ``name``,
    evaluated once per row.

    A plain projection would let the optimizer push later filters below it by copying
    the expression into every predicate that uses one of its fields, parsing the same
    text a dozen times per row. Producing the value through a one-element generator
    keeps it a single evaluation, placed after any repartitioning of the input.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def strict_json(text: Column, schema: str) -> Column:
    """The value of ``text``, a single JSON object, or null if it is anything else.

    Spark's parser reads the first value and ignores what follows. As the only element of an
    array, the object can't be followed by anything.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    # Inside a lambda, so that the text is parsed once for both uses.
    return F.transform(F.array(found), lambda values: F.when(F.size(values) == 1, values[0]))[0]


def _decode(msgs: DataFrame, schema: str) -> DataFrame:
    fields = dict(f.split() for f in schema.split(", "))
    strings = [name for name, kind in fields.items() if kind == "string"]
    text = F.col("_text")
    # The parser turns values of any type into text. The few bodies with another value where text
    # belongs are parsed once more, with types.
    names = "|".join(strings)
    # Few colons stand before anything but a text, so looking back from those is faster than trying each name at
    # each quote. A colon after a space isn't looked at closely, which the second pattern does.
    likely = text.rlike(rf':(?:(?<=\s:)|(?=\s*+[^"\sn])(?<="(?:{names})":))')
    odd = likely & text.rlike(rf'"({names})"\s*:\s*[^"\sn]')
    typed = strict_json(text, f"struct<{', '.join(f'{name}: variant' for name in strings)}>")
    body = F.struct(strict_json(text, f"struct<{schema}>").alias("all"), F.when(odd, typed).alias("typed"))
    parsed = parse_once(msgs.select(*_ENVELOPE, F.col("msg_value").cast("string").alias("_text")), body, "m")

    def checked(name: str) -> Column:
        value = F.col(f"m.all.{name}")
        if name in strings:
            return F.when(F.col("m.typed").isNull() | (F.schema_of_variant(f"m.typed.{name}") == "STRING"), value)
        # It also reads "NaN" in quotes as a number.
        special = F.isnan(value) | (F.abs(value) == float("inf"))
        return F.when(~special | ~text.rlike(rf'"{name}"\s*:\s*"'), value)

    fields = F.struct(*[checked(name).alias(name) for name in fields])
    return parse_once(parsed, fields, "f").select(*_ENVELOPE, "f.*")


def decode_telemetry(msgs: DataFrame) -> DataFrame:
    """Message bodies to the nine raw telemetry fields, keeping broker position and time.

    A null, empty or unparsable body gives nine nulls; a missing or mistyped field is
    null on its own; JSON ``NaN`` is a double NaN. No row is dropped.
    """
    return _decode(msgs, RAW_TELEMETRY)


def decode_expenses(msgs: DataFrame) -> DataFrame:
    """Message bodies to the eight raw expense fields, keeping broker position and time."""
    return _decode(msgs, RAW_EXPENSE)


def encode_messages(rows: DataFrame, key: str | Column = "vehicle_id") -> DataFrame:
    """Rows to keyed UTF-8 JSON messages (``msg_key``, ``msg_value``).

    Every column becomes a field; a null column is written as JSON null rather than
    left out, so a consumer sees the full record.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    body = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.select(
        F.encode(key_col, "UTF-8").alias("msg_key"),
        F.encode(body, "UTF-8").alias("msg_value"),
    )


def publish_messages(spark: SparkSession, encoded: DataFrame, folder: str, name: str, partitions: int = 2) -> None:
    """Append keyed messages (``msg_key``, ``msg_value``) to the landed topic ``<folder>/<name>.parquet``.

    Equal keys share a partition, in the order of their values. Offsets go on after the topic's last
    ones without gaps and are given out in parallel; messages that are there stay as they are. One
    publisher at a time is assumed.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    partition = F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int")
    order = [F.col(c) for c in ("kafka_partition", "msg_key", "msg_value")]
    rows = global_row_number(encoded.withColumn("kafka_partition", partition), order, "_row")
    first = rows.groupBy("kafka_partition").agg(F.min("_row").alias("_first"))
    if table_exists(spark, path):
        last = spark.read.schema(MESSAGES).parquet(path).groupBy("kafka_partition").agg((F.max("msg_offset") + 1).alias("_next"))
        first = first.join(last, "kafka_partition", "left")
    else:
        first = first.withColumn("_next", F.lit(0))
    offset = F.col("_row") - F.col("_first") + F.coalesce("_next", F.lit(0))
    rows = rows.join(first, "kafka_partition").withColumns({"msg_offset": offset.cast("long"), "broker_ts": F.current_timestamp()})
    rows.select("kafka_partition", "msg_offset", "msg_key", "msg_value", "broker_ts").write.mode("append").parquet(path)
