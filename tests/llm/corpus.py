"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ren tu sa vo ne pi dor"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "ÀÉ\u00a0x \x0b y\x1cz 😀 \x00",
    "\n\nx\n\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """size rate copies score kept words tokens owner blob path spans rules count host
    verdict n_words item seed draw part chat rows first target rejected component_id row key
    place""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, syllables: str = SYLLABLES
) -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + num_deleted] = generate_words(rng, num_inserted)
    return words


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return table(spark, rows, "doc_id long, text string")
