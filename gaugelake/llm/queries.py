"""Queries that run each text operator with its production parameters. Each takes ``(spark, data_dir)``.

Large outputs are reported as digests. Tokenizers are loaded from the directory set by ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import (
    bpe,
    chat,
    exact_dedup,
    html_extraction,
    packing,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
)
from gaugelake.llm.corpus import configure_arrow_batch_size
from gaugelake.llm.token_store import TokenStore
from gaugelake.llm.tokenizing import resolve_tokenizer_path
from gaugelake.sources.parquet import ensure_parallelism, table_path
from gaugelake.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACKING_END_ID = 1
FOLDS = 5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_arrow_batch_size(spark).read.parquet(table_path(data_dir, name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the document corpus."""
    return ensure_parallelism(_table(spark, data_dir, "documents"), "doc_id")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``quality`` and ``toxic`` labels, which cover a subset of the documents."""
    return _table(spark, data_dir, "labels")


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids of documents labeled high quality, which form the target set for quality filtering."""
    return labels(spark, data_dir).filter(F.col("quality") == 1).select("doc_id")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of ``docs`` a sequence and offset, replacing its token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(TOKENIZER), PACKING_END_ID
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report removal statistics per document."""
    return suffix_dedup.remove_duplicate_spans(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and mask each conversation once per participant, with that participant as the assistant."""
    rendered = chat.rotate_perspectives(_table(spark, data_dir, "conversations"))
    return chat.with_token_masks(rendered, resolve_tokenizer_path(TOKENIZER))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by identical text and mark the largest id in each group as kept."""
    return exact_dedup.find_exact_duplicates(documents(spark, data_dir), keep="largest")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a network trained with one of five folds held out."""
    docs = documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    model = toxicity.fit_toxicity(docs, labels(spark, data_dir).filter(~is_held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    return html_extraction.extract_main_text(
        ensure_parallelism(_table(spark, data_dir, "pages"), "page_id")
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new compressed token store, read it back, and report offsets, counts and checksums."""
    store = TokenStore(spark, create_scratch_folder(spark, "token-store").path)
    store.write(
        documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER), STORE_END_ID
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids, decode it again, and report the token count and digests."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    return bpe.decode_ids(
        bpe.encode_texts(documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return build_packing_plan(documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, likelihood ratio against the trusted documents, and ``kept`` flag."""
    docs = documents(spark, data_dir)
    return quality.score_quality(
        docs, quality.fit_quality(docs, load_trusted_ids(spark, data_dir))
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
