"""Atomic commits across multiple Parquet tables.

Spark commits each write separately, but the six catalog tables must stay consistent. Every write
therefore goes to a new folder under ``data/``, and a job commits by adding a small manifest under
``versions/`` that lists each table's folders. Readers use the latest manifest, so an interrupted
job publishes nothing. No data is ever deleted.

Appends use *size-tiered compaction*: only folders of similar size are merged. Each row is thus
rewritten a logarithmic number of times, and small appends do not rewrite large folders.

A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom.plans.parallel import run_concurrently
from shelfloom.schema import Table
from shelfloom.sources.files import SharedPath

# A table is compacted into one folder once this many upserts have accumulated.
MAX_PENDING_UPSERTS = 16
# A tier groups folders whose size in bytes lies between consecutive powers of this number, and is
# compacted once it has this many folders. A petabyte spans 14 tiers.
TIER_FOLDERS = 8
MERGED_FILE_BYTES = 128 << 20


class NotPublished(LookupError):
    """Raised when reading a table that no completed job has written."""


@dataclass(frozen=True)
class TableFolders:
    """A table's base data folders (``rows``) and the deltas merged on read (``upserts``).

    ``sizes`` caches the measured size in bytes of base folders, so each is listed only once.
    """

    rows: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)


class TableStore:
    """A folder of versioned tables."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self.root = SharedPath(spark, location)
        self.data = self.root / "data"
        self.versions = self.root / "versions"

    def exists(self) -> bool:
        """Return whether any job has written to this store, even without committing."""
        return self.data.exists()

    def published(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been published."""
        names = [name for name in self.versions.child_names() if name.endswith(".json")]
        if not names:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads((self.versions / names[-1]).read_text())
        tables = {
            name: TableFolders(**folders)
            for name, folders in manifest["tables"].items()
        }
        return Snapshot(self, manifest["version"], tables, manifest["progress"])

    def draft(self, *, from_scratch: bool = False, resume_key: str = "draft") -> Draft:
        """Start the next version from the published tables, or with none if ``from_scratch``.

        Drafts with the same ``resume_key`` must write the same rows, so that a retry can reuse
        the tables that an interrupted draft finished writing.
        """
        latest = self.published()
        tables = {} if from_scratch else dict(latest.tables)
        return Draft(
            self, latest.version + 1, tables, dict(latest.progress), resume_key
        )

    def folder(self, name: str) -> str:
        """Resolve a manifest entry to a folder in the store or to a linked external path."""
        return name if "/" in name else f"{self.data}/{name}"

    def unused_folders(self) -> list[str]:
        """List folders used only by old or uncommitted versions, for retention cleanup."""
        tables = self.published().tables.values()
        used = {
            name for folders in tables for name in (*folders.rows, *folders.upserts)
        }
        return [
            f"{self.data}/{name}"
            for name in self.data.child_names()
            if name not in used
        ]


@dataclass
class Snapshot:
    """The tables at one version, along with the last batch applied by each stream."""

    store: TableStore
    version: int
    tables: dict[str, TableFolders]
    progress: dict[str, int]

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def read(self, table: Table) -> DataFrame:
        if table not in self:
            raise NotPublished(
                f"no finished job has written {table.name} to {self.store.root}"
            )
        return self.read_or_empty(table)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read ``table`` with upserts applied. The result is empty if it was never written."""
        folders = self._folders(table)
        base = self._scan(table, folders.rows)
        if not folders.upserts:
            return base
        key = list(table.primary_key)
        upserts = self._scan(
            table.extended(table.name, _order="bigint"), folders.upserts
        )
        latest = upserts.groupBy(*key).agg(
            F.max_by(F.struct(*table.columns), "_order").alias("r")
        )
        return latest.select("r.*").unionByName(base.join(upserts, key, "left_anti"))

    def appended_since(self, previous: Snapshot, table: Table) -> DataFrame:
        """Return the rows appended to ``table`` since the ``previous`` snapshot."""
        old_folders = previous._folders(table).rows
        current_folders = self._folders(table).rows
        compacted = [name for name in old_folders if name not in current_folders]
        if compacted and previous._folders(table).upserts:
            return self.read(table).exceptAll(previous.read(table))
        added_df = self._scan(
            table, [name for name in current_folders if name not in old_folders]
        )
        return (
            added_df.exceptAll(self._scan(table, compacted)) if compacted else added_df
        )

    def _folders(self, table: Table) -> TableFolders:
        return self.tables.get(table.name, TableFolders())

    def _scan(self, table: Table, folder_names: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        if not folder_names:
            nulls = (f"NULL AS {column}" for column in table.columns)
            return table.conform(spark.range(1).selectExpr(*nulls).limit(0))
        return spark.read.schema(table.schema).parquet(
            *map(self.store.folder, folder_names)
        )


@dataclass
class Draft(Snapshot):
    """An uncommitted version with read-your-writes consistency.

    Writes are queued, and run concurrently when one of them is read or the draft is published.
    """

    resume_key: str
    _queued: dict[str, DataFrame] = field(default_factory=dict)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``."""
        self.tables[table.name] = TableFolders(
            [self._queue(table, table.for_writing(df))]
        )

    def link(self, table: Table, path: str) -> None:
        """Replace ``table`` with a reference to the Parquet files at ``path``, without copying."""
        self.tables[table.name] = TableFolders(
            [str(SharedPath(self.store.spark, path).absolute)]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` without deduplicating, and compact any full size tiers."""
        if self._folders(table).upserts:
            self.compact(table)
        folders = self._with_tiers_merged(table)
        new_folder = self._queue(table, table.for_writing(df))
        self.tables[table.name] = TableFolders(
            [*folders.rows, new_folder], sizes=folders.sizes
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per primary key. Only the delta is written."""
        if len(self._folders(table).upserts) >= MAX_PENDING_UPSERTS:
            self.compact(table)
        folders = self._folders(table)
        sequence_no = F.lit(len(folders.upserts)).cast("bigint")
        new_folder = self._queue(
            table, table.for_writing(df).withColumn("_order", sequence_no)
        )
        self.tables[table.name] = TableFolders(
            folders.rows, [*folders.upserts, new_folder]
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table fragmented by appends or upserts into a single folder."""
        self.replace(table, self.read(table))

    def resume(self, table: Table) -> bool:
        """Reuse ``table`` if an interrupted draft with the same ``resume_key`` fully wrote it."""
        data = self.store.data
        for name in data.child_names():
            if (
                name.startswith(self._prefix(table))
                and (data / name / "_SUCCESS").exists()
            ):
                self.tables[table.name] = TableFolders([name])
                return True
        return False

    def flush(self) -> None:
        """Run the queued writes."""
        writes = {
            name: partial(df.write.parquet, f"{self.store.data}/{name}")
            for name, df in self._queued.items()
        }
        run_concurrently(self.store.spark, writes)
        self._queued.clear()

    def publish(self) -> Snapshot:
        """Flush all writes, then commit them with a single rename of the manifest."""
        self.flush()
        manifest = {
            "version": self.version,
            "tables": {name: asdict(folders) for name, folders in self.tables.items()},
            "progress": self.progress,
        }
        staging_path = self.store.versions / f"{uuid4().hex}.pending"
        staging_path.create(json.dumps(manifest, indent=1))
        staging_path.move_to(self.store.versions / f"{self.version:012d}.json")
        return Snapshot(
            self.store, self.version, dict(self.tables), dict(self.progress)
        )

    def _scan(self, table: Table, folder_names: Sequence[str]) -> DataFrame:
        if self._queued.keys() & folder_names:
            self.flush()
        return super()._scan(table, folder_names)

    def _with_tiers_merged(self, table: Table) -> TableFolders:
        folders = self._folders(table)
        if len(folders.rows) < TIER_FOLDERS:
            return folders
        if self._queued.keys() & folders.rows:
            self.flush()
        tiers: dict[int, dict[str, int]] = defaultdict(dict)
        for name in folders.rows:
            size = folders.sizes.get(name)
            if size is None:
                size = SharedPath(self.store.spark, self.store.folder(name)).size()
            tiers[int(math.log(size + 1, TIER_FOLDERS))][name] = size
        unchanged, compacted = {}, []
        for tier in tiers.values():
            if len(tier) < TIER_FOLDERS:
                unchanged |= tier
            else:
                num_files = sum(tier.values()) // MERGED_FILE_BYTES + 1
                df = self._scan(table, list(tier)).coalesce(num_files)
                compacted.append(self._queue(table, table.for_writing(df)))
        return TableFolders([*unchanged, *compacted], sizes=unchanged)

    def _queue(self, table: Table, df: DataFrame) -> str:
        name = self._prefix(table) + uuid4().hex[:12]
        self._queued[name] = df
        return name

    def _prefix(self, table: Table) -> str:
        return f"{table.name}-v{self.version}-{self.resume_key}-"


def refresh_table(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite ``table`` with ``df``, publish the new version and return the written table."""
    draft = store.draft()
    draft.replace(table, df)
    return draft.publish().read(table)
