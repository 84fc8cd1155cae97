"""Checkpointed pipeline stages that let an interrupted run resume from the last completed stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.joins import union_all
from shelfloom.plans.staging import scratch_scope
from shelfloom.sources.files import SharedPath, TemporaryFolder

log = logging.getLogger(__name__)


def files_digest(*dfs: DataFrame) -> str:
    """Return a digest of the paths, sizes and modification times of these scans' input files."""
    metadata_columns = [
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    ]
    file_hashes = union_all(
        df.select(F.xxhash64(*metadata_columns).alias("file")) for df in dfs
    )
    return file_hashes.distinct().agg(F.hex(F.zeroifnull(F.bit_xor("file")))).first()[0]


def run_stages(
    df: DataFrame,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
    checkpoint_dir: SharedPath,
) -> DataFrame:
    """Run ``stages`` in order, resuming after the last complete checkpoint in ``checkpoint_dir``.

    Each result is written there as Parquet and read back, so losing an executor only reruns tasks
    of the current stage. When a stage finishes, its scratch data is deleted, along with the
    previous checkpoint if this run wrote it.
    """
    spark, stage_names, previous_checkpoint = df.sparkSession, list(stages), None
    checkpoints = {
        attempt.rpartition("-")[0]: checkpoint_dir / attempt
        for attempt in checkpoint_dir.child_names()
        if (checkpoint_dir / attempt / "_SUCCESS").exists()
    }
    if completed := [name for name in stage_names if name in checkpoints]:
        log.info("going on after the stage %s", completed[-1])
        df = spark.read.parquet(str(checkpoints[completed[-1]]))
        stage_names = stage_names[stage_names.index(completed[-1]) + 1 :]
    for name in stage_names:
        checkpoint = TemporaryFolder(spark, checkpoint_dir / f"{name}-{uuid4().hex}")
        with scratch_scope():
            result = stages[name](df)
            result.write.parquet(str(checkpoint), mode="append")
        checkpoint.keep()
        if previous_checkpoint:
            previous_checkpoint.remove()
        df = spark.read.schema(result.schema).parquet(str(checkpoint))
        previous_checkpoint = checkpoint
    return df
