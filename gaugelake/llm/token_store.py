"""On-disk storage for token ids, with one zstandard frame per document and a shared compression dictionary.

A store is a folder containing:

- ``frames/*.bin``: eight magic bytes, the dictionary's SHA-256 and the bytes per token id, followed by the
  frames of a range of documents sorted by id. Each frame holds a document's token ids as little-endian integers;
- ``dictionary-<sha256>.zdict``: the dictionary, trained on serialized token ids, which lets short documents
  compress nearly as well as long ones;
- ``index``: a Parquet table of each document's file, byte offset and size, so it can be fetched in one read;
- ``manifest``: a Parquet table with one row per file. It is written last, so a store without it is incomplete.

Each task attempt writes to a unique file name, and the index that Spark commits references only files
from successful attempts. The folder must be on a filesystem that ``pyarrow.fs`` can also access.
"""

import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gaugelake.llm import arrays
from gaugelake.llm.corpus import (
    MAX_TASKS,
    Columns,
    WorkerSingleton,
    limit_batch_bytes,
    select_id_and_text,
    split_batch,
    map_batches,
    map_groups,
    map_texts,
    deduplicate_by_id,
)
from gaugelake.llm.tokenizing import ENCODE_BATCH_BYTES, build_worker_encoder
from gaugelake.sources.files import Folder

DICTIONARY_BYTES = 112 << 10
SAMPLE_DOCUMENTS = 4_000
SHORT_DOCUMENT_BYTES = 8 << 10
TEXT_BYTES_PER_FILE = 32 << 20
COMPRESSION_LEVEL = 3

_HEADER_FORMAT = "<8s32sB"
_MAGIC = b"TOKZSTD1"
_IDS_PER_BATCH = 1 << 20
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, size long, ids_before long, n_tokens long"
)
_MANIFEST_SCHEMA = "file string, first_doc_id long, last_doc_id long, file_tokens long, file_start long"


class CorruptStoreError(ValueError):
    """Raised when a file in the store does not match its header or the index."""


class TokenStore:
    """A folder of compressed token ids."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        sample_documents: int = SAMPLE_DOCUMENTS,
        text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
    ) -> "TokenStore":
        """Tokenize and store ``docs``, appending ``end_id`` to each. Raises ``FileExistsError`` if the index exists.

        A null or empty text is stored as just ``end_id``. Null and duplicate ids are handled by ``deduplicate_by_id``.
        The dictionary is trained on at most ``sample_documents`` short documents and is empty if there are too few.
        The file count is capped at ``MAX_TASKS``. Beyond that, files grow larger but are still streamed.
        """
        if self._folder.exists("index"):
            raise FileExistsError(self.path)
        docs = select_id_and_text(deduplicate_by_id(docs))
        folder = self.path
        encoder = build_worker_encoder(self.spark, tokenizer_path)
        max_token_id = max(
            end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
        )
        id_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        samples, text_bytes = _sample_documents(
            docs, encoder, end_id, id_dtype, sample_documents
        )
        dictionary = _train_dictionary(samples)
        digest = hashlib.sha256(dictionary).digest()
        filesystem, root = _resolve_filesystem(folder)
        filesystem.create_dir(f"{root}/frames")
        with filesystem.open_output_stream(
            f"{root}/dictionary-{digest.hex()}.zdict"
        ) as file:
            file.write(dictionary)

        def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            batches = limit_batch_bytes(batches, max_bytes=ENCODE_BATCH_BYTES)
            if (first_batch := next(batches, None)) is None:
                return
            zstd_dict = zstandard.ZstdCompressionDict(dictionary)
            zstd = zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, zstd_dict, write_checksum=True, write_dict_id=False
            )
            (filesystem, root), file_name = (
                _resolve_filesystem(folder),
                f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex[:12]}.bin",
            )
            with filesystem.open_output_stream(f"{root}/frames/{file_name}") as file:
                byte_offset, token_offset = (
                    file.write(
                        struct.pack(_HEADER_FORMAT, _MAGIC, digest, id_dtype.itemsize)
                    ),
                    0,
                )
                for batch in chain([first_batch], batches):
                    ids, offsets = encoder.value.encode(batch["text"], end_id)
                    frames = [
                        zstd.compress(document)
                        for document in np.split(ids.astype(id_dtype), offsets[1:-1])
                    ]
                    frame_offsets = byte_offset + arrays.lengths_to_offsets(
                        list(map(len, frames))
                    )
                    location_columns = (
                        [file_name] * len(batch),
                        frame_offsets[:-1],
                        np.diff(frame_offsets),
                    )
                    yield batch["doc_id"], *location_columns, token_offset + offsets[
                        :-1
                    ], np.diff(offsets)
                    byte_offset, token_offset = byte_offset + file.write(
                        b"".join(frames)
                    ), token_offset + len(ids)

        num_files = max(
            -(-text_bytes // text_bytes_per_file),
            self.spark.sparkContext.defaultParallelism,
        )
        sorted_docs = docs.repartitionByRange(
            min(num_files, MAX_TASKS), "doc_id"
        ).sortWithinPartitions("doc_id")
        map_batches(sorted_docs, write_file, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )
        self._write_manifest(digest.hex())
        return self

    def read(
        self, first_doc_id: int | None = None, last_doc_id: int | None = None
    ) -> DataFrame:
        """Read all documents, or only those in an inclusive id range. Frames outside the range are not read.

        Each row has ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens`` and ``ids``
        (little-endian uint32). A mismatched dictionary or corrupt frame raises ``CorruptStoreError``.
        """
        index_df = self._table("index", _INDEX_SCHEMA)
        manifest_df = self._table("manifest", _MANIFEST_SCHEMA)
        folder = self.path
        if first_doc_id is not None:
            index_df = index_df.filter(F.col("doc_id") >= first_doc_id)
        if last_doc_id is not None:
            index_df = index_df.filter(F.col("doc_id") <= last_doc_id)

        def read_file(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            file_entries = pa.concat_batches(list(batches)).sort_by("offset")
            for entries in split_batch(
                file_entries, file_entries["n_tokens"].to_numpy(), _IDS_PER_BATCH
            ):
                ids, offsets = _decompress(folder, entries)
                yield entries["doc_id"], entries["start"], np.diff(
                    offsets
                ), arrays.as_binary(ids, offsets)

        entries_df = (
            index_df.repartition(max(manifest_df.count(), 1), "file")
            .join(manifest_df.select("file", "file_start"), "file")
            .withColumn("start", F.col("file_start") + F.col("ids_before"))
        )
        return map_groups(
            entries_df,
            ["file"],
            read_file,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _write_manifest(self, dictionary_sha256: str) -> None:
        doc_id_bounds = F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias(
            "last_doc_id"
        )
        file_stats_df = (
            self._table("index", _INDEX_SCHEMA)
            .groupBy("file")
            .agg(*doc_id_bounds, F.sum("n_tokens").alias("file_tokens"))
        )
        # An unpartitioned window is safe here: it has one row per file, so at most MAX_TASKS rows.
        file_start = F.sum("file_tokens").over(Window.orderBy("first_doc_id")) - F.col(
            "file_tokens"
        )
        manifest_df = file_stats_df.withColumns(
            {"file_start": file_start, "dictionary_sha256": F.lit(dictionary_sha256)}
        )
        manifest_df.write.parquet(f"{self.path}/manifest")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to an Arrow filesystem and path."""
    scheme, _, rest = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _sample_documents(
    docs: DataFrame,
    encoder: WorkerSingleton,
    end_id: int,
    id_dtype: np.dtype,
    max_samples: int,
) -> tuple[list[bytes], int]:
    """Sample short documents by id hash. Returns their serialized token ids and the corpus byte size from one scan."""

    def serialize(texts: pa.Array) -> Columns:
        ids, offsets = encoder.value.encode(texts, end_id)
        return [arrays.as_binary(ids.astype(id_dtype), offsets)]

    text_bytes = F.octet_length("text")
    id_hash = F.xxhash64("doc_id")
    observation = Observation()
    sample_modulus = max(docs.count() // max_samples, 1)
    sample_df = docs.observe(observation, F.sum(text_bytes).alias("bytes"))
    sample_df = sample_df.filter(
        (F.pmod(id_hash, F.lit(sample_modulus)) == 0)
        & (text_bytes <= SHORT_DOCUMENT_BYTES)
    )
    samples = (
        map_texts(sample_df, serialize, "ids binary")
        .orderBy(id_hash)
        .limit(max_samples)
        .collect()
    )
    return [bytes(row.ids) for row in samples], observation.get["bytes"] or 0


def _train_dictionary(samples: list[bytes]) -> bytes:
    try:
        size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _decompress(folder: str, entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and offsets of contiguous documents in one file, fetching their frames in a single read."""
    (filesystem, root), file_name, header_bytes = (
        _resolve_filesystem(folder),
        entries["file"][0].as_py(),
        struct.calcsize(_HEADER_FORMAT),
    )
    starts = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    with filesystem.open_input_file(f"{root}/frames/{file_name}") as file:
        magic, digest, id_bytes = struct.unpack(
            _HEADER_FORMAT, file.read_at(header_bytes, 0).ljust(header_bytes)
        )
        frames = file.read_at(starts[-1] + sizes[-1] - starts[0], starts[0])
    if magic != _MAGIC:
        raise CorruptStoreError(f"{file_name} is not a file of token ids")
    with filesystem.open_input_stream(
        f"{root}/dictionary-{digest.hex()}.zdict"
    ) as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise CorruptStoreError(f"{file_name} was written with another dictionary")
    zstd = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    try:
        documents = [
            zstd.decompress(frames[start : start + size])
            for start, size in zip(starts - starts[0], sizes)
        ]
    except zstandard.ZstdError as error:
        raise CorruptStoreError(f"{file_name} has a damaged frame") from error
    ids = np.frombuffer(b"".join(documents), f"<u{id_bytes}").astype("<u4")
    return ids, arrays.lengths_to_offsets(list(map(len, documents))) // id_bytes
