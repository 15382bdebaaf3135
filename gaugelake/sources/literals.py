"""Small DataFrames built from literal rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame with ``rows`` embedded in the query plan as literals.

    Unlike ``createDataFrame``, this starts no Python worker and lets the optimizer detect an empty input.
    """
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows] or [
        F.lit(None).cast(schema)
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.array(*structs)))
        .filter(F.lit(bool(rows)))
    )
