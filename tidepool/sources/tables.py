"""Fixed schemas of the event tables and a checked reader.

Records have fixed schemas, never inferred from data: a table whose columns
or types differ is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

# A partitioned log as a topic reader returns it, plus an arrival sequence.
TOPIC_LOG = StructType([
    StructField("seq", LongType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Raw transfers in arrival order; trans_time is compact UTC text.
TRANSFERS = StructType([
    StructField("seq", LongType()),
    StructField("txn_id", StringType()),
    StructField("payer", StringType()),
    StructField("payee", StringType()),
    StructField("trans_time", StringType()),
    StructField("amount", LongType()),
    StructField("code", StringType()),
])

# Server heartbeats; ts_ms is the server's clock, arrival_ts the monitor's.
HEARTBEATS = StructType([
    StructField("seq", LongType()),
    StructField("server_id", StringType()),
    StructField("is_online", BooleanType()),
    StructField("ts_ms", LongType()),
    StructField("arrival_ts", TimestampType()),
])

# Server registry export.
SERVERS = StructType([
    StructField("server_id", StringType()),
    StructField("host", StringType()),
    StructField("zone", StringType()),
    StructField("role", StringType()),
    StructField("added_at", TimestampType()),
    StructField("retired_at", TimestampType()),
])

# Lines of file versions in a landing directory.
FILE_LINES = StructType([
    StructField("path", StringType()),
    StructField("mtime", TimestampType()),
    StructField("line_no", IntegerType()),
    StructField("value", StringType()),
])

# A small side file, one row per line.
SIDE_LINES = StructType([
    StructField("line_no", IntegerType()),
    StructField("value", StringType()),
])

SCHEMAS = {
    "topic_log": TOPIC_LOG,
    "transfers": TRANSFERS,
    "heartbeats": HEARTBEATS,
    "servers": SERVERS,
    "file_lines": FILE_LINES,
    "side_lines": SIDE_LINES,
}


class SchemaMismatch(ValueError):
    """A table's columns or types differ from the fixed schema."""


def check_schema(df: DataFrame, expected: StructType, name: str = "table") -> DataFrame:
    """Return ``df`` restricted to the expected columns, or raise."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"{field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` and check it against its fixed schema."""
    df = spark.read.parquet(table_path(base, name))
    expected = SCHEMAS.get(name)
    return check_schema(df, expected, name) if expected is not None else df
