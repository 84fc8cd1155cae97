"""Read and write token files: concatenated token ids with Elias-Fano encoded document offsets.

A dataset is a directory of shards in ascending ``doc_id`` order::

    shards/<name>.tokens    raw little-endian unsigned token ids, suitable for memory mapping
    shards/<name>.bounds    each document's start offset, plus the last document's end offset
    shards/<name>.docs      document ids; documents with a null id sort first and have no entry
    manifest/               Parquet, one row per shard, with its global token and document offsets

``bounds`` and ``docs`` are Elias-Fano sequences, so a document offset takes about 12 bits instead
of 64. Each task attempt writes uniquely named shards, which only become part of the dataset through
the manifest that Spark commits. Failed or retried tasks therefore cannot corrupt the dataset.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.llm.batches import (
    Batches,
    WorkerCache,
    counts_to_offsets,
    slice_by_weight,
    rebatch_by_text_size,
)
from shelfloom.llm.elias_fano import EliasFano, encode
from shelfloom.llm.tokenizing import Encoder, JsonEncoder
from shelfloom.plans.ordering import running_totals
from shelfloom.plans.staging import scratch_scope, stage
from shelfloom.sources.files import SharedPath

_SHARDS_SCHEMA = (
    "task long, place long, name string, id_bytes long, n_docs long, n_tokens long"
)
_TOKENS_PER_READ = 1 << 20
_TASKS_PER_BLOCK = 1024


class _EncodedBatch(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_tokens(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_file: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the dataset and return its manifest.

    ``dataset_dir`` must not already contain a dataset and must be accessible to executors through
    ``pyarrow.fs``. Shards roll over at a document boundary after about ``shard_tokens`` tokens, so
    documents are never split. A null text is treated as empty and produces only ``end_id``. Every
    row counts as a document, including duplicates. Null ids sort first, and rows that share a
    ``doc_id`` are ordered by the CRC-32 of their text, which distributes them across tasks. An
    empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, dataset_dir).absolute
    if is_dataset_complete(spark, dataset_dir):
        raise FileExistsError(f"{root} already holds token files")
    encoder = JsonEncoder(tokenizer_file)
    if not 0 <= end_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(f"end id {end_id} does not fit into {encoder.dtype}")
    (root / "shards").make_folder()
    # Broadcast the tokenizer so it is parsed once per worker rather than once per task.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    memo = WorkerCache(spark)
    dataset_uri = str(root)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        fs = _open_shard_filesystem(dataset_uri)
        partition_id = TaskContext.get().partitionId()
        worker_encoder = broadcast_encoder.value
        encoded_batches = (
            _encode_batch(batch, worker_encoder, memo.entries, end_id)
            for batch in rebatch_by_text_size(batches)
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex[:12]}"
            shard_stats = _write_shard(
                fs, name, chain([first_batch], encoded_batches), shard_tokens
            )
            entry = {
                "task": partition_id,
                "place": shard_index,
                "name": name,
                **shard_stats,
            }
            yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sort_keys = "doc_id", F.crc32("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys, "text"
    )
    with scratch_scope():
        shards = stage(sorted_texts.mapInArrow(write_partition, _SHARDS_SCHEMA))
        temp_manifest = root / f"_manifest-{uuid4().hex}"
        _with_offsets(shards).write.parquet(str(temp_manifest))
        temp_manifest.move_to(root / "manifest")
    return read_manifest(spark, dataset_dir)


def is_dataset_complete(spark: SparkSession, dataset_dir: str) -> bool:
    """Return whether the dataset has a manifest, which is committed last by a single rename."""
    return SharedPath(spark, f"{dataset_dir}/manifest").exists()


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return ``name, id_bytes, n_docs, n_tokens, first_doc, first_token`` for each shard."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_tokens(
    spark: SparkSession, dataset_dir: str, *, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` and optionally ``ids`` for each document.

    ``start`` is the document's global token offset. The checksum is computed over the token ids as
    little-endian 32-bit integers, so it is independent of their storage width.
    """
    dataset_uri = str(SharedPath(spark, dataset_dir).absolute)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            reader = ShardReader(dataset_uri, entry["name"], entry["id_bytes"])
            yield from reader.scan(entry["first_token"], with_ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    manifest = read_manifest(spark, dataset_dir)
    # Set the partition count explicitly: each tiny manifest row expands into a whole shard.
    num_partitions = min(
        max(manifest.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return manifest.repartition(num_partitions).mapInArrow(
        read_partition, f"{schema}, ids array<long>" if with_ids else schema
    )


class ShardReader:
    """Random-access reader for one shard in the manifest. Does not require a Spark session."""

    def __init__(self, dataset_dir: str, name: str, id_bytes: int):
        self._files = _open_shard_filesystem(dataset_dir)
        self._name = name
        self._dtype = np.dtype(f"<u{id_bytes}")
        self._bounds, self._doc_ids = self._sequence("bounds"), self._sequence("docs")
        self._without_id = len(self) - len(self._doc_ids)

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def __getitem__(self, place: int) -> np.ndarray:
        """Return the token ids of the document at index ``place`` in the shard."""
        return self._ids(self._bounds[place], self._bounds[place + 1])

    def places_of(self, doc_id: int) -> range:
        start = bisect_left(self._doc_ids, doc_id)
        end = bisect_right(self._doc_ids, doc_id)
        return range(self._without_id + start, self._without_id + end)

    def scan(self, first_token: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches with the ``read_tokens`` schema."""
        doc_offsets = self._bounds.decode()
        non_null_ids = pa.array(self._doc_ids.decode())
        doc_ids = pa.concat_arrays(
            [pa.nulls(self._without_id, pa.int64()), non_null_ids]
        )
        for row_slice in slice_by_weight(np.diff(doc_offsets), _TOKENS_PER_READ):
            batch_offsets = (
                doc_offsets[row_slice.start : row_slice.stop + 1]
                - doc_offsets[row_slice.start]
            )
            token_ids = self._ids(
                doc_offsets[row_slice.start], doc_offsets[row_slice.stop]
            ).astype("<u4")
            columns = {
                "doc_id": doc_ids[row_slice],
                "start": first_token + doc_offsets[row_slice],
                "n_tokens": np.diff(batch_offsets),
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(token_ids, batch_offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    batch_offsets, token_ids.astype(np.int64)
                )
            yield pa.record_batch(columns)

    def _ids(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._dtype.itemsize
        with self._files.open_input_file(f"{self._name}.tokens") as token_file:
            return np.frombuffer(
                token_file.read_at((end - start) * id_bytes, start * id_bytes),
                self._dtype,
            )

    def _sequence(self, suffix: str) -> EliasFano:
        with self._files.open_input_file(f"{self._name}.{suffix}") as index_file:
            return EliasFano(index_file.read())


def _open_shard_filesystem(dataset_dir: str) -> FileSystem:
    """Return a filesystem rooted at the dataset's shard directory, given a Hadoop-style path."""
    if "://" not in dataset_dir or dataset_dir.startswith("file:"):
        fs = LocalFileSystem()
        path = re.sub(r"^file:/+", "/", dataset_dir)
    else:
        fs, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", dataset_dir))
    return SubTreeFileSystem(f"{path}/shards", fs)


def _encode_batch(
    batch: pa.RecordBatch, encoder: Encoder, memo: dict, end_id: int
) -> _EncodedBatch:
    token_ids, offsets = encoder.encode(batch["text"], memo)
    doc_ids = batch["doc_id"].drop_null().to_numpy().copy()
    return _EncodedBatch(
        doc_ids, np.diff(offsets) + 1, np.insert(token_ids, offsets[1:], end_id)
    )


def _write_shard(
    fs: FileSystem,
    name: str,
    encoded_batches: Iterator[_EncodedBatch],
    shard_tokens: int,
) -> dict[str, int]:
    """Write from ``encoded_batches`` until the shard is full, and return its size statistics."""
    doc_ids, lengths, tokens_written = [], [], 0
    with fs.open_output_stream(f"{name}.tokens") as token_file:
        for batch in encoded_batches:
            token_file.write(batch.ids)
            doc_ids.append(batch.doc_ids)
            lengths.append(batch.lengths)
            tokens_written += len(batch.ids)
            if tokens_written >= shard_tokens:
                break
    doc_offsets = counts_to_offsets(np.concatenate(lengths))
    for suffix, values in (("bounds", doc_offsets), ("docs", np.concatenate(doc_ids))):
        with fs.open_output_stream(f"{name}.{suffix}") as index_file:
            index_file.write(encode(values))
    return {
        "id_bytes": batch.ids.itemsize,
        "n_docs": len(doc_offsets) - 1,
        "n_tokens": tokens_written,
    }


def _with_offsets(shards: DataFrame) -> DataFrame:
    shards_with_block = shards.withColumn(
        "block", F.floor(F.col("task") / _TASKS_PER_BLOCK)
    )
    cumulative = running_totals(
        shards_with_block,
        order=["task", "place"],
        docs=F.col("n_docs"),
        tokens=F.col("n_tokens"),
    )
    return cumulative.select(
        *("name", "id_bytes", "n_docs", "n_tokens"),
        (F.col("docs") - F.col("n_docs")).alias("first_doc"),
        (F.col("tokens") - F.col("n_tokens")).alias("first_token"),
    )
