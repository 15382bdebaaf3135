"""Row-level hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of ``columns``, including null indicators because ``xxhash64`` alone skips nulls."""
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))
