"""Corpus preparation pipeline: quality filtering, three deduplication stages and sequence packing.

Every stage takes ``(spark, docs, sf_dir)`` and accepts empty input. All but the last preserve the columns of
``docs``, including any extra ones. The first stage evaluates each row independently. Later stages drop rows
with a null ``doc_id`` and treat rows with the same ``doc_id`` as a single document.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import exact_dedup, quality, queries, simhash, suffix_dedup
from gaugelake.llm.corpus import configure_arrow_batch_size
from gaugelake.sources.parquet import ensure_parallelism
from gaugelake.sources.scratch import ScratchTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or dissimilar to the trusted documents."""
    configure_arrow_batch_size(spark)
    return quality.drop_low_quality(
        docs, quality.fit_quality(docs, queries.load_trusted_ids(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null text is treated as empty."""
    configure_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of documents connected by a SimHash Hamming distance of at most 2.

    Texts with no words form a single cluster.
    """
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50+ bytes that also occur in a document with a smaller id, then drop empty documents."""
    configure_arrow_batch_size(spark)
    deduped_df = suffix_dedup.deduplicate_substrings(docs).filter(F.col("text") != "")
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, splitting only when necessary. Return one row per chunk."""
    configure_arrow_batch_size(spark)
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = queries.documents(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = ensure_parallelism(stage_table.rows, "doc_id")
        previous_table = stage_table
    return previous_table.rows
