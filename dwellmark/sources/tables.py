"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.columns import EVENT_COLUMNS

EVENT_SCHEMA = ", ".join(f"{name} string" for name in EVENT_COLUMNS)

# A delivered event: the five event fields plus the UTC arrival time of its file.
DELIVERY_SCHEMA = f"{EVENT_SCHEMA}, landed_at timestamp_ntz"

# A product session recorded by a collector; session_end_ts is null while the session is open.
RECORD_SCHEMA = "session_id string, user_id string, category string, product string, session_start_ts bigint, session_end_ts bigint"

TABLE_SCHEMAS = {
    "shop_events": DELIVERY_SCHEMA,
    "event_lines": "line_id bigint, file_name string, line string",
    "stored_sessions": RECORD_SCHEMA,
    "session_borders": (
        "session_id string, user_id string, category string, session_start_ts bigint, session_end_ts bigint"
    ),
    "gap_settings": "category string, gap_seconds int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))
