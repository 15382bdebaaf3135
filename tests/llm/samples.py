"""Synthetic test documents, with an emphasis on edge cases."""

import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import make_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "row",
    "place",
    "spans",
    "kept",
    "count",
    "rank",
    "size",
    "fingerprint",
    "ids",
    "score",
    "toxic",
    "a.b",
]


def prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vé wu ßa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


PASSAGE = prose(60, seed=1)
EDGE_CASE_ROWS = [
    (-(2**63), prose(30, seed=2)),
    (-1, f"{prose(40, seed=3)} {PASSAGE}"),
    (0, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r "),
    (3, "one"),
    (4, "Two WORDS"),
    (5, f"{PASSAGE}\n{prose(25, seed=4)}\n{PASSAGE}\n \n \n{PASSAGE}"),
    (6, prose(80, seed=5)),
    (6, prose(80, seed=5)),
    (7, prose(80, seed=5)),
    (8, "a rival text"),
    (8, "the greater rival text"),
    (8, None),
    (None, prose(50, seed=6)),
    (
        9,
        "İstanbul ΟΔΟΣ é ́x ﬁ 漢字 🙂🙂 a b c\x1cd\x85e \x00 it's I'LL 12½ #*$%&|<> "
        * 3,
    ),
    (10, "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|>"),
    (11, "a" * 3000),
    (12, "a" * 700 + " " + "ab" * 900),
    (13, f"{prose(60_000, seed=7)} {PASSAGE}"),
    (2**63 - 1, prose(30, seed=2)),
]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Build a multi-partition DataFrame with conflicting columns from (doc_id, text) pairs or a dict."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    return with_conflicting_columns(
        make_df(
            spark, rows, StructType.fromDDL("doc_id long, text string")
        ).repartition(3)
    )


def get_texts_by_id(rows) -> dict[int, str]:
    """Return the lexicographically largest text for each non-null ID, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
