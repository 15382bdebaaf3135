"""Streaming deduplication that drops re-sent readings but keeps corrected values."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugelake.operators.relational import filter_not_null
from gaugelake.schemas import READING_KEY
from gaugelake.session import register_module_by_value
from gaugelake.streaming.runner import StreamJob

register_module_by_value(__name__)

_DEDUP_KEY = [*READING_KEY, "value"]


def deduplicate_readings(readings_df: DataFrame, output_path: str) -> StreamJob:
    """Append each distinct (reading key, value) pair to a Parquet directory once, however late duplicates arrive."""
    non_null_df = filter_not_null(readings_df, *_DEDUP_KEY).select(
        *_DEDUP_KEY, "attributes", "ingestion_ts"
    )
    deduplicated_df = non_null_df.mapInArrow(
        _deduplicate_within_batches, non_null_df.schema
    ).dropDuplicates(_DEDUP_KEY)
    return StreamJob(
        readings_df.sparkSession,
        deduplicated_df.writeStream.format("parquet").option("path", output_path),
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to limit skew, as Spark does no map-side dedup on streams."""
    for batch in batches:
        indexed_keys = pa.table(batch.select(_DEDUP_KEY)).append_column(
            "row", pa.array(np.arange(batch.num_rows))
        )
        first_indices = indexed_keys.group_by(_DEDUP_KEY, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())
