"""Declared schemas of the lake's tables. Every column is nullable; validation happens before a write."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(*base: StructField, **columns: DataType) -> StructType:
    """Build a schema from the ``base`` fields followed by nullable ``columns``."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


GAUGE_KEY = ["station_id", "datatype"]
READING_KEY = [*GAUGE_KEY, "event_time_ms"]

RAW = build_schema(
    station_id=STRING,
    datatype=STRING,
    value=LONG,
    event_time_ms=LONG,
    attributes=STRING_ARRAY,
    source_record=STRING,
    ingestion_ts=LONG,
)
METRICS = build_schema(
    station_id=STRING,
    total_observations=LONG,
    missing_observations=LONG,
    missing_percentage=DOUBLE,
    last_updated_ts=LONG,
)
BOOKMARKS = build_schema(
    job_name=STRING, last_processed_ingestion_ts=LONG, updated_ts=LONG
)
INCREMENT = build_schema(station_id=STRING, total_new=LONG, missing_new=LONG)

SOURCE_RECORDS = build_schema(
    record_id=LONG, dataset_id=STRING, ingestion_ts=LONG, payload=STRING
)
RAW_WITH_RECORD_ID = build_schema(SOURCE_RECORDS["record_id"], *RAW)
FEED_REQUESTS = build_schema(
    request_id=LONG,
    feed_name=STRING,
    dataset_id=STRING,
    start_date=DATE,
    end_date=DATE,
    page_limit=INT,
    run_ts=LONG,
)
FEED_PAGES = build_schema(
    request_id=LONG,
    page_offset=LONG,
    attempt=INT,
    status=INT,
    sent_ms=LONG,
    elapsed_ms=LONG,
    body=STRING,
)
# JSON response body of a page. Results are read as strings to preserve unknown keys and JSON types.
PAGE_ENVELOPE = build_schema(
    metadata=build_schema(resultset=build_schema(offset=LONG, count=LONG, limit=LONG)),
    results=STRING_ARRAY,
)
# A rejected record is identified by its landing record_id or its position in a page, whichever is available.
QUARANTINE = build_schema(
    record_id=LONG,
    request_id=LONG,
    page_offset=LONG,
    record_no=INT,
    ingestion_ts=LONG,
    payload=STRING,
    errors=STRING_ARRAY,
)
REJECTED_ROWS = build_schema(*RAW, errors=STRING_ARRAY)

TABLE_VERSIONS = build_schema(
    snapshot_id=LONG,
    parent_id=LONG,
    table_name=STRING,
    version_no=LONG,
    committed_ms=LONG,
    operation=STRING,
    path=STRING,
)
DATA_FILES = build_schema(
    path=STRING,
    table_name=STRING,
    added_version=LONG,
    removed_version=LONG,
    record_count=LONG,
    file_bytes=LONG,
    min_ingestion_ts=LONG,
    max_ingestion_ts=LONG,
)
STORAGE_LISTING = build_schema(
    path=STRING, modified_at=TimestampNTZType(), size_bytes=LONG
)

BY_TABLE_NAME = {
    "precipitation_raw": RAW,
    "station_missing_metrics": METRICS,
    "job_watermarks": BOOKMARKS,
    "source_records": SOURCE_RECORDS,
    "feed_requests": FEED_REQUESTS,
    "feed_pages": FEED_PAGES,
    "feed_refetch": FEED_PAGES,
    "table_versions": TABLE_VERSIONS,
    "data_files": DATA_FILES,
    "storage_listing": STORAGE_LISTING,
}
