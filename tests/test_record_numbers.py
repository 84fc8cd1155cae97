"""Tests for numbering the lines of exported records without a shuffle."""

from __future__ import annotations

from shelfloom.operators.rendering import number_lines_in_records
from shelfloom.sources.dump import read_dump
from tests.support import assert_same_rows, get_final_plan, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_line_numbers_continue_across_blocks_and_arrow_batches(spark, tmp_path):
    expected = []
    for file_index, record_lengths in enumerate(
        [(1, 3, 150, 2, 40, 1), (60, 5), (2,), (1, 1)]
    ):
        lines = [
            (source_id, n + 1, f"line {n}" if n else f"Id: {source_id}")
            for source_id, length in enumerate(record_lengths, 10 * file_index)
            for n in range(length)
        ]
        (tmp_path / f"{file_index}.txt").write_text(
            "".join(f"{line[2]}\n" for line in lines)
        )
        expected += lines
    with settings(spark, SMALL_PARTITIONS_CONF):
        numbered_df = number_lines_in_records(read_dump(spark, str(tmp_path)))
        assert "Exchange hashpartitioning" not in get_final_plan(numbered_df)
        assert_same_rows(numbered_df, expected)
