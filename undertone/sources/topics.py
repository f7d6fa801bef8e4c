"""Kafka source and sink. Connecting to a broker requires Spark's Kafka connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RECORD_SCHEMA = "topic string, key binary, value binary"
# Without a limit, the first batch would read the entire backlog.
MAX_BATCH_MESSAGES = 2_000_000


def build_subscription_options(
    brokers: str, topics: str, max_batch_messages: int | None = MAX_BATCH_MESSAGES
) -> dict[str, str]:
    """Build the Kafka options to read comma-separated ``topics`` from their earliest offsets."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topics,
        "startingOffsets": "earliest",
    }
    if max_batch_messages:
        options["maxOffsetsPerTrigger"] = str(max_batch_messages)
    return options


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the messages table schema."""
    return records_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS msg_time",
        "timestampType AS time_type",
    )


def read_topics(
    spark: SparkSession,
    brokers: str,
    topics: str,
    max_batch_messages: int | None = MAX_BATCH_MESSAGES,
) -> DataFrame:
    """Stream messages from Kafka. High-volume topic partitions are split across multiple tasks."""
    reader = spark.readStream.format("kafka").options(
        **build_subscription_options(brokers, topics, max_batch_messages)
    )
    return to_messages(
        reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
    )


def encode_records(
    df: DataFrame, topic_expr: str, key_expr: str, value_expr: str
) -> DataFrame:
    """Build UTF-8 encoded Kafka records from three string-valued SQL expressions."""
    return df.selectExpr(
        f"{topic_expr} AS topic",
        f"binary({key_expr}) AS key",
        f"binary({value_expr}) AS value",
    )


@dataclass(frozen=True)
class TopicSink:
    """A sink that publishes records to Kafka ``brokers``, or to a Parquet ``folder`` when there is no broker."""

    brokers: str | None = None
    folder: str | None = None

    def __post_init__(self):
        if (self.brokers is None) == (self.folder is None):
            raise ValueError("give either brokers or a folder")

    @property
    def format(self) -> str:
        """The Spark data source format."""
        return "kafka" if self.brokers else "parquet"

    @property
    def options(self) -> dict[str, str]:
        """The data source options."""
        return (
            {"kafka.bootstrap.servers": self.brokers}
            if self.brokers
            else {"path": self.folder}
        )

    def publish(self, records_df: DataFrame) -> None:
        """Publish each record to the topic in its ``topic`` column."""
        records_df.write.format(self.format).options(**self.options).save(mode="append")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records published to a folder as ``out_topic, key_text, value_text``."""
    records_df = spark.read.schema(RECORD_SCHEMA).parquet(folder)
    return records_df.selectExpr(
        "topic AS out_topic", "string(key) AS key_text", "string(value) AS value_text"
    )
