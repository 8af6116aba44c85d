"""Declared schemas and readers for the message-log tables.

Tables are Parquet, stored as ``<data_dir>/<name>.parquet``. They are always
read with a declared schema, never inferred, so a file whose columns do not
fit fails the read instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUEUE_DELIVERIES = "queue_deliveries"
PUBLISH_REQUESTS = "publish_requests"
QUEUE_BINDINGS = "queue_bindings"
PUBLISHER_OUTBOX = "publisher_outbox"

# The replayable message log: one row per message handed to a consumer.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("queue", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("published_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# What every message of the log has.
ALWAYS_SET = ("msg_id", "log_offset", "queue", "exchange", "routing_key", "redelivered", "arrival_ts", "value")

# Events handed to the publisher, to be enveloped and routed.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_ts", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("routing_key", T.StringType()),
        T.StructField("content_type", T.StringType()),
    ]
)

# Which queues each (fanout) exchange copies messages to.
BINDING_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("queue", T.StringType()),
        T.StructField("binding_key", T.StringType()),
    ]
)

# Messages as publisher nodes wrote them, before any broker.
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("outbox_id", T.LongType()),
        T.StructField("written_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

SCHEMAS = {
    PUBLISHER_OUTBOX: OUTBOX_SCHEMA,
    QUEUE_DELIVERIES: DELIVERY_SCHEMA,
    PUBLISH_REQUESTS: REQUEST_SCHEMA,
    QUEUE_BINDINGS: BINDING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_fits(stored: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless every declared column is stored, with the declared type.
    Extra stored columns are allowed; a missing one would otherwise be read
    as nulls."""
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise ValueError(f"{what}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise ValueError(f"{what}: column {f.name} is {have[f.name].simpleString()}, not {f.dataType.simpleString()}")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch read of one table with its declared schema. The stored schema
    (from the Parquet footers, no data is read) must fit the declaration;
    the same reader is then projected onto the declared columns, so the
    files are listed once and unused columns are still pruned."""
    schema = schema or SCHEMAS[name]
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    check_fits(df.schema, schema, path)
    return df.select(*[f.name for f in schema.fields])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table with the declared schema.

    A table stored as a folder is read from that folder, partition columns in
    folder names included; new part files are picked up as they appear. A table
    stored as a single file is every file of its name in data_dir or any folder
    below it. A missing table raises."""
    schema = schema or SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    named = {"pathGlobFilter": f"{name}.parquet", "recursiveFileLookup": "true"}
    if not spark.read.schema(schema).options(**named).parquet(data_dir).inputFiles():
        raise FileNotFoundError(path)
    return reader.options(**named).parquet(data_dir)


def of_queue(log: DataFrame, queue: str, after: int | None = None) -> DataFrame:
    """The log's rows of one queue, matched exactly, and only those after a log
    offset if one is given. Both conditions reach the Parquet scan.

    A part file that lacks a declared column is read as nulls by Spark. So a null
    in a column that every message has fails the read, in any column in use."""
    near = (F.col("queue") == F.lit(queue)) | F.col("queue").isNull()
    exact = F.col("queue") == F.lit(queue)
    if after is not None:
        near &= (F.col("log_offset") > F.lit(after)) | F.col("log_offset").isNull()
        exact &= F.col("log_offset") > F.lit(after)
    checked = [
        F.coalesce(c, F.raise_error(F.lit(f"a file of the message log lacks {c}"))).alias(c) if c in ALWAYS_SET else F.col(c)
        for c in log.columns
    ]
    return log.where(near).select(*checked).where(exact)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether path is a folder, by its own file system."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def path_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is stored at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What is stored at path; no rows where nothing has been stored yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], schema)


def read_text_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """The text lines stored at path; none where nothing has been stored yet."""
    try:
        return spark.read.text(path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return spark.createDataFrame([], "value string")


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUEUE_DELIVERIES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PUBLISH_REQUESTS)


def bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUEUE_BINDINGS)
