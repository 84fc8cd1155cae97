"""Digests of texts that are split across multiple rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfloom.llm.batches import Batches, rebatch_by_text_size

_DIGESTS_PER_BATCH = 1024


def sha256_of_parts(parts: DataFrame, separator: str) -> DataFrame:
    """Return each key and the ``sha256`` of its parts, concatenated in order with ``separator``.

    ``parts`` has three columns: key, position and text. Null texts are skipped along with their
    separator. SHA-256 cannot be parallelized, so all parts for a key stream through one task, but
    only one batch is in memory at a time.
    """
    key_col, position_col, text_col = parts.columns
    output_schema = parts.select(key_col, F.lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(output_schema)
    separator_bytes = separator.encode()

    def hash_group(group: Iterator[dict]) -> str:
        hasher = hashlib.sha256()
        for i, part in enumerate(
            row["text"] for row in group if row["text"] is not None
        ):
            hasher.update(separator_bytes + part if i else part)
        return hasher.hexdigest()

    def hash_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in rebatch_by_text_size(batches) for row in batch.to_pylist()
        )
        digests = (
            {key_col: key, "sha256": hash_group(group)}
            for key, group in groupby(rows, itemgetter(key_col))
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_parts = parts.repartition(key_col).sortWithinPartitions(
        key_col, position_col
    )
    binary_parts = sorted_parts.select(
        key_col, F.col(text_col).cast("binary").alias("text")
    )
    return binary_parts.mapInArrow(hash_partition, output_schema)
