"""Full refresh of the six catalog tables and the rejects table from a text dump."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfloom import schema
from shelfloom.operators import dump, normalize
from shelfloom.operators.quality import row_counts
from shelfloom.plans.parallel import run_concurrently, run_concurrently_ordered
from shelfloom.plans.staging import Staged, scratch_scope, stage, stage_with_metrics
from shelfloom.schema import Table
from shelfloom.sources.dump import dump_fingerprint, read_dump
from shelfloom.sources.store import TableStore

log = logging.getLogger(__name__)

LOADED_TABLES = (*schema.CATALOG_TABLES, schema.REJECTS)


class LoadRefused(Exception):
    """Raised when a strict load fails validation. The published catalog is left unchanged."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{rule}: {count}" for rule, count in violations.items() if count
        )
        super().__init__(f"the dump breaks the schema ({details})")


class DumpTables:
    """Builds tables from parsed dump lines, staging shared intermediate results once."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    @cached_property
    def judged(self) -> Staged:
        records = normalize.validate_records(stage(dump.records(self.lines)))
        return stage_with_metrics(records, sound=F.count_if("sound"))

    @cached_property
    def categories(self) -> DataFrame:
        return stage(
            normalize.categories(
                stage(normalize.first_category_occurrences(self.lines))
            )
        )

    def fault_counts(self) -> DataFrame:
        return normalize.fault_counts(self.lines, self.judged.rows)

    def build(self, table: Table) -> DataFrame:
        """Build the DataFrame for one of ``LOADED_TABLES``."""
        match table:
            case schema.PRODUCTS:
                return normalize.products(self.judged.rows)
            case schema.REVIEWS:
                return normalize.reviews(self.lines, self.judged.rows)
            case schema.CATEGORIES:
                return self.categories
            case schema.CATEGORY_HIERARCHY:
                return normalize.hierarchy_edges(self.categories, self.categories)
            case schema.PRODUCT_CATEGORY:
                links = normalize.category_mentions(
                    self.lines, self.judged.rows, self.categories
                )
                return table.conform(links).distinct()
            case schema.RELATED_PRODUCTS:
                valid_records = self.judged.rows.filter("sound")
                return normalize.related_pairs(valid_records, valid_records)
            case schema.REJECTS:
                return normalize.rejects(self.lines, self.judged.rows)
        raise ValueError(f"a dump does not give the table {table.name}")

    def build_all(self, tables: Sequence[Table]) -> dict[Table, DataFrame]:
        """Build a DataFrame for each table, staging their shared inputs concurrently."""
        spark = self.lines.sparkSession
        run_concurrently_ordered(spark, lambda: self.judged, lambda: self.categories)
        return run_concurrently(
            spark, {table: partial(self.build, table) for table in tables}
        )


class CatalogLoad:
    """A resumable load of the dump at ``dump_path`` into the store at ``target``.

    Changes are not visible to readers until ``finish``. A retry on the same, unchanged files reuses
    every table that an interrupted attempt finished writing.
    """

    def __init__(self, spark: SparkSession, dump_path: str, target: str):
        self._draft = TableStore(spark, target).draft(
            from_scratch=True, resume_key=dump_fingerprint(spark, dump_path)
        )
        classified_lines = dump.classify_lines(read_dump(spark, dump_path))
        self._source = DumpTables(dump.parse_lines(classified_lines, by_kind=True))

    def violations(self) -> dict[str, int]:
        """Return the violation count for each of the nine validation rules."""
        return dict(self._source.fault_counts().collect())

    def write(self, tables: Sequence[Table]) -> None:
        """Write any of ``tables`` not already written, without publishing them."""
        pending_tables = [
            t for t in tables if t not in self._draft and not self._draft.resume(t)
        ]
        for table, df in self._source.build_all(pending_tables).items():
            self._draft.replace(table, df)
        self._draft.flush()

    def finish(self) -> dict[str, int]:
        """Write the remaining tables, publish all tables atomically and return their row counts."""
        self.write(LOADED_TABLES)
        written_tables = {
            table.name: self._draft.read(table) for table in LOADED_TABLES
        }
        counts = dict(row_counts(written_tables).collect())
        self._draft.publish()
        records = self._source.judged
        log.info(
            "loaded %d of %d records: %s",
            records.metrics["sound"],
            records.count,
            counts,
        )
        return counts


def load_catalog(
    spark: SparkSession, dump_path: str, target: str, *, strict: bool = False
) -> dict[str, int]:
    """Replace the catalog at ``target`` with the dump's contents and return each table's row count.

    Invalid records and reviews go to the ``rejects`` table. With ``strict``, any violation raises
    ``LoadRefused`` instead, before anything is written.
    """
    with scratch_scope():
        load = CatalogLoad(spark, dump_path, target)
        if strict:
            violations = load.violations()
            if any(violations.values()):
                raise LoadRefused(violations)
        return load.finish()
