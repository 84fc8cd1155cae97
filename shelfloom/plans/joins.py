"""Join and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfloom.plans.staging import Staged, stage_with_metrics
from shelfloom.plans.tasks import Tasks, compute_hot_key_splits

# Spark's bitmap functions work on pages of 2**15 bits. A hash filter takes 16 MB at most.
_PAGE_SHIFT = 15
_MAX_PAGES = 4096
_BITS_PER_KEY = 64


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that hot keys in ``left`` can be split across tasks.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from
    a shuffle and nothing downstream reuses the join's partitioning. An aggregate or window on the
    join key, just before or after, silently disables this and leaves the hot key in one task.
    Adding a hash of the key to the join matches the same rows, but gives the join a partitioning
    that no adjacent operator shares. Spark still broadcasts a side that is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes differ"
        )
    key_hash = F.hash(*keys)
    left = left.withColumn("_route", key_hash)
    right = right.withColumn("_route", key_hash)
    return left.join(right, ["_route", *keys], how).drop("_route")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    tasks: Tasks,
    how: str = "inner",
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a ``lookup`` with one row per key, using fixed-size tasks.

    Each task builds a hash table from its lookup partition, which ``tasks`` must be sized for, and
    probes it without sorting. Spark does not split such tasks, so hot keys are salted here and
    their lookup rows replicated for each salt value. Detecting hot keys takes a scan of ``df``, or
    of its stored or staged ``source`` if ``df`` is expensive to compute.
    """
    if tasks.count == 1:
        return skew_join(df, lookup, on, how)
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = compute_hot_key_splits(df if source is None else source, *keys)
    if hot_keys.count:
        num_salts = F.ifnull("_pieces", F.lit(1))
        row_salt = F.pmod(F.hash(*df.columns), num_salts)
        all_salts = F.sequence(F.lit(0), num_salts - 1)
        df, lookup = (
            side.join(hot_keys.as_lookup(), keys, "left")
            .withColumn("_piece", salt)
            .drop("_pieces")
            for side, salt in ((df, row_salt), (lookup, F.explode(all_salts)))
        )
        keys = [*keys, "_piece"]
    # When both join inputs are plain shuffles, Spark raises their partition count to the session
    # setting. Renaming the keys prevents that.
    aliases = {key: f"_dealt_{key}" for key in keys}
    partitioned_lookup = tasks.by(
        lookup.withColumnsRenamed(aliases), *aliases.values()
    ).toDF(*lookup.columns)
    return (
        tasks.by(df, *keys)
        .join(tasks.lookup(partitioned_lookup), keys, how)
        .drop("_piece")
    )


def semi_join_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored`` whose key is in ``batch``, which should be staged.

    A left outer, semi or anti join cannot broadcast its left side, so a small batch on the left
    would shuffle the whole stored table. With the batch on the right, Spark sees its actual size
    and broadcasts it if it is small enough, so the table is only scanned.
    """
    return stored.join(batch.select(*key).distinct(), list(key), "left_semi")


def find_new_rows(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` (staged, one row per key) whose key is not in ``stored``."""
    existing = stored.join(batch, list(key), "left_semi")
    return batch.join(existing, list(key), "left_anti")


def prefiltered_inner_join(
    df: DataFrame, keys: Staged, on: Sequence[str], tasks: Tasks = Tasks(1)
) -> DataFrame:
    """Inner-join a wide ``df`` with ``keys``, shuffling very few unmatched rows.

    If ``keys`` is too large to broadcast, a hash filter of bounded size is broadcast instead.
    """
    if keys.fits_broadcast:
        return df.join(keys.as_lookup(), list(on))
    candidates = split_by_hash_filter(df, keys, on)[0]
    if tasks.count == 1:
        return candidates.join(keys.rows, list(on))
    return lookup_join(candidates, keys.rows, on, tasks, source=df)


def prefiltered_anti_join(df: DataFrame, keys: Staged, on: Sequence[str]) -> DataFrame:
    """Anti-join a wide ``df`` with ``keys``, shuffling very few of the retained rows."""
    if keys.fits_broadcast:
        return df.join(keys.as_lookup(), list(on), "left_anti").select(df["*"])
    candidates, unmatched = split_by_hash_filter(df, keys, on)
    return unmatched.unionByName(candidates.join(keys.rows, list(on), "left_anti"))


def split_by_hash_filter(
    df: DataFrame, keys: Staged, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches, without a shuffle.

    The false positive rate is 1 in 64 for up to two million keys and increases beyond that.
    """
    num_pages = min((_BITS_PER_KEY * keys.count >> _PAGE_SHIFT) + 1, _MAX_PAGES)
    cast_keys = (F.col(name).cast(keys.rows.schema[name].dataType) for name in on)
    bit_index = F.pmod(F.xxhash64(*cast_keys), F.lit(num_pages << _PAGE_SHIFT)).cast(
        "int"
    )
    page_index = F.shiftright(bit_index, _PAGE_SHIFT)
    bit_offset = bit_index % (1 << _PAGE_SHIFT)
    page_col = f"page_{uuid4().hex}"
    bitmap_col = f"bitmap_{uuid4().hex}"
    bitmaps = keys.rows.groupBy(page_index.alias(page_col)).agg(
        F.bitmap_construct_agg(bit_offset).alias(bitmap_col)
    )
    joined = df.join(F.broadcast(bitmaps), page_index == F.col(page_col), "left")
    byte = F.conv(
        F.hex(F.substring(bitmap_col, F.shiftright(bit_offset, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = F.bit_get(byte, bit_offset % 8).eqNullSafe(1)
    return joined.filter(is_set).drop(page_col, bitmap_col), joined.filter(
        ~is_set
    ).drop(page_col, bitmap_col)


def find_duplicate_candidates(
    df: DataFrame, columns: Sequence[str], tasks: Tasks = Tasks(1)
) -> DataFrame:
    """Return all rows duplicated on ``columns``, plus rare false positives from hash collisions.

    Counting hashes is far cheaper than grouping whole rows and leaves few rows to compare exactly.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    counts = tasks.sums(hashed, "_hash", count=F.lit(1))
    duplicate_hashes = counts.filter(F.col("count") > 1).drop("count")
    return hashed.join(
        stage_with_metrics(duplicate_hashes).as_lookup(), "_hash", "left_semi"
    ).drop("_hash")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
