"""Declared schemas. Nothing is inferred: every reader passes one of these."""

from pyspark.sql import types as T

# Landed message-bus records, one row per delivered record.
RAW_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_COORDINATES = ["topic", "partition_id", "msg_offset"]

POST_COLUMNS = ["topic", "partition_id", "msg_offset", "received_at", "status_id",
                "user", "text", "created_at", "language"]

# Wide-column cells of the keyed post table.
CELL = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("cell_value", T.StringType()),
    T.StructField("version_ts", T.TimestampType()),
])

CELL_COORDINATES = ["row_key", "family", "qualifier"]

# One language profile file: gram counts and the total per gram length.
PROFILE = T.StructType([
    T.StructField("freq", T.MapType(T.StringType(), T.LongType())),
    T.StructField("n_words", T.ArrayType(T.LongType())),
    T.StructField("name", T.StringType()),
])
