"""Read text dumps as lines grouped into blocks.

A *block* is a bounded range of consecutive lines from one file, which lets downstream steps process
a large file or record in parallel. Every reader here returns ``file_name, block, line_text``, with
the lines of each block contiguous and ordered within one partition. *Dump order* sorts by file
name, then block, then line position within the block.

A dump file is either a single text file, possibly compressed, or a ``file_name=<name>`` folder of
sequential ``part-<number>`` files, as written by ``write_dump``.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.plans.ordering import row_index_in_task
from shelfloom.sources.csv import replacing_export

TABLE_BLOCK_LINES = 2**15

# A compressed file is a single input split, so splits are subdivided every 2**22 lines.
_SPLIT_BLOCK_BITS = 22
# A block number stores the byte offset within a part file in its low bits, and the part number
# in its high bits.
_OFFSET_BITS = 40


def assign_table_blocks(
    lines: DataFrame, lines_per_block: int = TABLE_BLOCK_LINES
) -> DataFrame:
    """Partition an unordered table of lines into sorted blocks by ``file_name`` and ``line_no``."""
    return (
        lines.withColumn("block", F.expr(f"line_no DIV {lines_per_block}"))
        .repartition("block", "file_name")
        .sortWithinPartitions("block", "file_name", "line_no")
        .drop("line_no")
    )


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump file, folder or glob as UTF-8, replacing invalid bytes with U+FFFD.

    Block numbers depend on how Spark splits the files, so they are only valid within one scan.
    """
    raw_df = spark.read.text(path)
    partitioned = "file_name" in raw_df.columns
    if partitioned:
        raw_df = spark.read.schema(_schema(partitioned)).text(path)
    else:
        _require_distinct_names(raw_df.inputFiles())
    return assign_scan_blocks(_with_file_and_split(raw_df, partitioned))


def stream_dump(
    spark: SparkSession,
    folder: str,
    *,
    in_parts: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream dump files from ``folder``. Call ``assign_scan_blocks`` on each micro-batch."""
    reader = spark.readStream.schema(_schema(in_parts))
    if files_per_batch is not None:
        if in_parts:
            raise ValueError(
                "a limit on files per batch would separate the parts of a dump file"
            )
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_and_split(
        reader.option("maxFileAge", "36500d").text(folder), in_parts
    )


def assign_scan_blocks(lines: DataFrame) -> DataFrame:
    """Derive ``block`` from ``split``. ``lines`` must come directly from a file scan."""
    chunk = F.shiftright(row_index_in_task(), _SPLIT_BLOCK_BITS)
    return lines.select(
        "file_name", (F.col("split") + chunk).alias("block"), "line_text"
    )


def write_dump(dump_lines: DataFrame, folder: str) -> None:
    """Write a table of lines as text to a new folder, each dump file as parallel part files."""
    sorted_df = dump_lines.orderBy("file_name", "line_no").select(
        "file_name", "line_text"
    )
    # Disable file rollover, since files written by the same task would share a part number.
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(folder)


def write_records(lines: DataFrame, folder: str) -> None:
    """Export the output of ``render_record_lines``, replacing any previous export.

    A record is never split across files.
    """
    sorted_df = lines.repartition("source_id").sortWithinPartitions(
        "source_id", "section", "place"
    )
    with replacing_export(lines.sparkSession, folder) as staging:
        sorted_df.select("line_text").write.option("maxRecordsPerFile", 0).text(
            staging, "none"
        )


def dump_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the dump's file paths, sizes and modification times without reading any content."""
    files = spark.read.format("binaryFile").load(path)
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def _schema(partitioned: bool) -> str:
    return "value string, file_name string" if partitioned else "value string"


def _with_file_and_split(raw_df: DataFrame, partitioned: bool) -> DataFrame:
    name = F.col("_metadata.file_name")
    split = F.col("_metadata.file_block_start")
    if partitioned:
        part_no = F.split_part(name, F.lit("-"), F.lit(2)).cast("bigint")
        name = F.ifnull("file_name", F.lit(""))
        split = F.shiftleft(part_no, _OFFSET_BITS) + split
    return raw_df.select(
        name.alias("file_name"),
        split.alias("split"),
        F.make_valid_utf8("value").alias("line_text"),
    )


def _require_distinct_names(paths: list[str]) -> None:
    name_counts = Counter(path.rpartition("/")[2] for path in paths)
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(
            f"dump files load in name order, so names must differ: {duplicates}"
        )
