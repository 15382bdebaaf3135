"""Shared operator utilities: input normalization, size-bounded batching and per-worker singletons."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugelake.llm.arrays import changes, runs
from gaugelake.sources.scratch import ScratchTable

# Intermediate arrays are about 50x the size of the input text, so this bounds worker memory.
BATCH_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 32 << 20
# Above this limit, a task processes multiple groups sequentially.
MAX_TASKS = 100_000

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Transform = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def configure_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches to 8 MB. Each batch is buffered off-heap in both the JVM and the Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return spark


def text_or_empty(name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the other columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        "doc_id",
        text_or_empty(),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def unwrap_rows(rows: DataFrame) -> DataFrame:
    """Restore the columns nested by ``wrap_rows``, using the current ``text``."""
    return rows.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``.

    Among rows that share an id, the one whose text sorts highest is kept. The duplicate check reads only
    the ids, so full rows are not shuffled when the ids are already unique.
    """
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return valid_docs
    window = Window.partitionBy("doc_id").orderBy(
        F.desc_nulls_last("row.text"), F.to_json("row")
    )
    ranked = valid_docs.select("doc_id", F.struct("*").alias("row")).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked.where(F.col("place") == 1).select("row.*")


def exclude_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded_docs``. The ids are materialized first to get their count."""
    id_table = ScratchTable(
        excluded_docs.select("doc_id"), "dropped-ids", rows=F.count("*")
    )
    excluded_ids = broadcast_if_small(id_table.rows, 16 * id_table.measures["rows"])
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit. Larger inputs use a shuffle join."""
    return F.broadcast(rows) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else rows


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of groups needed to use every core and shuffle partition."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each slice's ``row_sizes``, excluding its first row, sum to less than ``limit``."""
    for start, length in zip(
        *runs(changes(np.cumsum(row_sizes, dtype=np.int64) // limit))
    ):
        yield batch.slice(start, length)


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly ``max_bytes`` of string data in ``column``."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        )


def map_batches(rows: DataFrame, transform: Transform, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain arrays, taking column names and types from ``schema``."""
    return rows.mapInArrow(_with_output_schema(transform, schema), schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], transform: Transform, schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``transform`` is called once per group and streams that group's batches."""
    return rows.groupBy(*keys).applyInArrow(
        _with_output_schema(transform, schema), schema
    )


def map_texts(
    docs: DataFrame, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to size-bounded batches of texts, returning ``doc_id`` and the columns in ``schema``."""

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [batch["doc_id"], *compute(batch["text"])]
            for batch in limit_batch_bytes(batches)
        )

    return map_batches(select_id_and_text(docs), transform, f"doc_id long, {schema}")


def _with_output_schema(transform: Transform, schema: str) -> Callable:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in transform(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)
        # Workers are reused and would otherwise retain this task's peak memory while running the next operator.
        pa.default_memory_pool().release_unused()

    return apply


class WorkerSingleton:
    """An object that is lazily initialized once per Python worker and cached across the tasks that use it."""

    def __init__(self, spark: SparkSession, factory: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    @property
    def value(self):
        """This worker's instance, created on first access."""
        cache = self._shared.value
        if "instance" not in cache:
            cache["instance"] = cloudpickle.loads(cache["recipe"])()
        return cache["instance"]
