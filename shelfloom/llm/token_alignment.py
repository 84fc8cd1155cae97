"""Align two tokenizations of a corpus for distillation and vocabulary transfer.

A text of up to ``chunk_bytes`` is a single chunk in which every group is closed. Longer texts are
split into arbitrary byte ranges that separate tasks encode into fragments (see ``token_groups``).
A tree reduction with bounded fan-in then merges the fragments. Only their boundary state is passed
up the tree. Closed groups stay in the files of the level that closed them, so no task holds all
the tokens of a long text.

A group's last A token and last B token end at the same offset and form a *link*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfloom.llm.batches import (
    Batches,
    WorkerCache,
    to_binary_array,
    counts_to_offsets,
    rebatch_by_text_size,
    to_list_array,
    owners,
    to_bytes_and_offsets,
    sums,
    slice_by_text_size,
)
from shelfloom.llm.token_groups import TEXT_START, Fragment, TokenRuns, TokenizerPair
from shelfloom.llm.tokenizing import open_encoder, find_word_boundaries
from shelfloom.plans.joins import union_all, prefiltered_anti_join
from shelfloom.plans.staging import stage, stage_bulky, stage_with_metrics

_CHUNKS_SCHEMA = "doc_id long, split_id long, node long, offset long, start long, end long, text binary"
_FRAGMENTS_SCHEMA = """doc_id long, split_id long, node long, prefix binary, suffix binary, last_cut long,
    faithful boolean, closed array<struct<start: long, tokens: binary>>"""
_BOUNDARY_STATE_TYPE = pa.struct(
    {
        "prefix": pa.binary(),
        "suffix": pa.binary(),
        "last_cut": pa.int64(),
        "faithful": pa.bool_(),
    }
)
_CLOSED_RUNS_FIELD = pa.field(
    "closed", pa.list_(pa.struct({"start": pa.int64(), "tokens": pa.binary()}))
)
_NODE_KEY = ["doc_id", "split_id", "node"]

FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def align_tokenizers(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    *,
    chunk_bytes: int = 1 << 15,
    fan_in: int = 256,
) -> Alignment:
    """Encode each ``text``, prefixed with a space, with both tokenizers and group the tokens.

    Each file is a byte-level ``tokenizers`` definition or a SentencePiece ``.model``. Special token
    strings are treated as plain text. A text that is null, is empty or does not round-trip byte for
    byte through both tokenizers produces one empty run. Every row counts as a document, including
    duplicates and rows with a null ``doc_id``. An empty input produces no runs. Neither
    ``chunk_bytes`` nor ``fan_in`` affects the resulting groups.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be positive, and fan_in at least 2")
    pair = TokenizerPair(
        *(open_encoder(path, plain_text=True) for path in (a_file, b_file))
    )
    memo = WorkerCache(docs.sparkSession)
    prefixed_text = F.concat(
        F.lit(" "), F.nullif(F.try_validate_utf8("text"), F.lit(""))
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    is_long = F.zeroifnull(F.octet_length("text")) >= chunk_bytes

    short_docs = texts.filter(~is_long).withColumn("text", prefixed_text)
    encoded = short_docs.mapInArrow(
        partial(_encode_whole_documents, pair=pair, memo=memo),
        "doc_id long, tokens binary",
    )
    unsplit_columns = {
        "split_id": F.lit(None).cast("bigint"),
        "start": F.lit(0).cast("bigint"),
    }
    runs = stage_bulky(encoded).withColumns(unsplit_columns)

    # Staging materializes the nondeterministic split ids, which distinguish duplicate long texts.
    split_columns = {"text": prefixed_text, "split_id": F.monotonically_increasing_id()}
    split_texts = partial(
        _split_into_chunks, size=chunk_bytes, cuts_words=pair.cuts_words
    )
    chunks = (
        texts.filter(is_long)
        .withColumns(split_columns)
        .mapInArrow(split_texts, _CHUNKS_SCHEMA)
    )
    staged_chunks = stage_with_metrics(chunks, last=F.max("node"))
    if staged_chunks.count:
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = staged_chunks.rows.repartition(
            min(num_partitions, staged_chunks.count), "split_id", "node"
        )
        leaves = stage_bulky(
            repartitioned.mapInArrow(
                partial(_leaves, pair=pair, memo=memo), _FRAGMENTS_SCHEMA
            )
        )
        runs = runs.unionByName(
            _tree_reduce_fragments(leaves, staged_chunks.metrics["last"], fan_in)
        )
    staged_chunks.folder.remove()
    return Alignment(runs.select("doc_id", "split_id", "start", "tokens"), pair.widths)


@dataclass(frozen=True)
class Alignment:
    """A corpus's token groups, packed into ``runs`` rows of ``doc_id, split_id, start, tokens``.

    A single-chunk document has one run and a null ``split_id``. The runs of a split document share
    a ``split_id`` and are ordered by ``start``. Offsets are in bytes and include the leading space.
    """

    runs: DataFrame
    widths: np.ndarray

    def groups(self) -> DataFrame:
        """Return one row per group: ``doc_id, start, end, a_ids, b_ids``; ``end`` is exclusive."""
        schema = "doc_id long, start long, end long, a_ids array<int>, b_ids array<int>"
        return self.runs.mapInArrow(
            partial(_extract_groups, widths=self.widths), schema
        )

    def link_counts(self) -> DataFrame:
        """Return ``a_id, b_id, count, is_best``, flagging each B id's most frequent links as best.

        One token in a link is always a suffix of the other, so the row count is roughly bounded by
        the size of the two vocabularies in bytes, regardless of corpus size.
        """
        partial_counts = self.runs.select("tokens").mapInArrow(
            _count_links, "link long, count long"
        )
        totals = partial_counts.groupBy("link").agg(F.sum("count").alias("count"))
        a_id = F.shiftright("link", 32).cast("int")
        b_id = (F.col("link") % 2**32).cast("int")
        pairs = totals.select(a_id.alias("a_id"), b_id.alias("b_id"), "count")
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return pairs.withColumn("is_best", F.col("count") == max_count)

    def figures(self) -> Column:
        """Return a struct of per-run metrics (``FIGURES``) that can be summed per document.

        ``n_best`` counts the run's links that are the most frequent for their B id, and
        ``count_sum`` is the sum of its links' corpus-wide frequencies.
        """
        sort_keys = [("a_id", "ascending"), ("b_id", "ascending")]
        counts = self.link_counts().toArrow().sort_by(sort_keys)
        a_ids, b_ids, *link_stats = (column.to_numpy() for column in counts.columns)
        broadcast_links = self.runs.sparkSession.sparkContext.broadcast(
            (_pack_link_keys(a_ids, b_ids), *link_stats)
        )

        @F.arrow_udf(", ".join(f"{name} long" for name in FIGURES))
        def compute_run_metrics(tokens: pa.Array) -> pa.Array:
            return _compute_metrics(TokenRuns.unpack(tokens), *broadcast_links.value)

        return compute_run_metrics("tokens")

    def spelled(self) -> Column:
        """Format each run as ASCII bytes, e.g. ``a1,a2|b1;a3|b2,b3``."""
        # Each token is followed by a comma or, where the side changes, "|" after A and ";" after B.
        delimited_ids = (
            b"%d%c" % (token_id, sep)
            for token_id in range(len(self.widths) // 2)
            for sep in b",|,;"
        )
        lookup = self.runs.sparkSession.sparkContext.broadcast(pa.array(delimited_ids))

        @F.arrow_udf("binary")
        def format_runs(tokens: pa.Array) -> pa.Array:
            runs = TokenRuns.unpack(tokens)
            data, offsets = to_bytes_and_offsets(
                lookup.value.take(2 * runs.tokens + runs.changes_side())
            )
            return pc.binary_slice(to_binary_array(data, offsets[runs.borders]), 0, -1)

        return format_runs("tokens")


def _encode_whole_documents(
    batches: Batches, pair: TokenizerPair, memo: WorkerCache
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        runs, is_lossless = pair.encode(batch["text"], memo.entries)
        tokens = pc.if_else(is_lossless, to_binary_array(*runs), b"")
        yield batch.select(["doc_id"]).append_column("tokens", tokens)


def _split_into_chunks(
    batches: Batches, size: int, cuts_words: bool
) -> Iterator[pa.RecordBatch]:
    """Split texts into byte ranges, each with enough context to be encoded exactly.

    A chunk's ``text`` starts at ``offset`` and extends to the enclosing word boundaries. A word is
    split at most once, so no more than two tasks encode it, regardless of its length.
    """
    for batch in batches:
        for row in range(len(batch)):
            data, _ = to_bytes_and_offsets(batch["text"][row : row + 1])
            inner_boundaries = np.flatnonzero(find_word_boundaries(data) & cuts_words)
            boundaries = np.concatenate([[0], inner_boundaries, [len(data)]])
            starts = np.arange(0, max(len(data), 1), size)
            word_indices, first_indices = np.unique(
                np.searchsorted(inner_boundaries, starts, "right"), return_index=True
            )
            ranges = pairwise([*starts[first_indices], len(data)])
            for node, (offset, (start, end)) in enumerate(
                zip(boundaries[word_indices], ranges)
            ):
                text = data[
                    offset : boundaries[np.searchsorted(boundaries, end)]
                ].tobytes()
                id_columns = {
                    name: batch[name][row : row + 1] for name in ("doc_id", "split_id")
                }
                position_columns = {
                    "node": [node],
                    "offset": [offset],
                    "start": [start],
                    "end": [end],
                }
                yield pa.record_batch(
                    {**id_columns, **position_columns, "text": [text]}
                )


def _leaves(
    batches: Batches, pair: TokenizerPair, memo: WorkerCache
) -> Iterator[pa.RecordBatch]:
    def build_fragment(
        tokens: np.ndarray, is_lossless: bool, offset: int, start: int, end: int
    ) -> Fragment:
        if not is_lossless or not len(tokens):
            return Fragment(faithful=False)
        end_offsets = offset + pair.ends(tokens)
        in_range = (start < end_offsets) & (end_offsets <= end)
        return (Fragment() if start else TEXT_START) + Fragment.of(
            tokens[in_range], end_offsets[in_range]
        )

    for batch in rebatch_by_text_size(batches):
        (tokens, run_offsets), is_lossless = pair.encode(batch["text"], memo.entries)
        ranges = (batch[name].to_numpy() for name in ("offset", "start", "end"))
        yield _fragments_to_batch(
            batch,
            map(
                build_fragment,
                np.split(tokens, run_offsets[1:-1]),
                is_lossless,
                *ranges,
            ),
        )


def _merge_fragments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sibling_groups = (
            (Fragment(**child) for child in children.as_py())
            for children in batch["children"]
        )
        yield _fragments_to_batch(
            batch, (sum(siblings, Fragment()) for siblings in sibling_groups)
        )


def _fragments_to_batch(
    nodes: pa.RecordBatch, fragments: Iterator[Fragment]
) -> pa.RecordBatch:
    structs = pa.array(
        [*map(asdict, fragments)],
        pa.struct([*_BOUNDARY_STATE_TYPE, _CLOSED_RUNS_FIELD]),
    )
    columns = nodes.select(_NODE_KEY).columns + structs.flatten()
    return pa.record_batch(columns, _NODE_KEY + structs.type.names)


def _tree_reduce_fragments(leaves: DataFrame, last_node: int, fan_in: int) -> DataFrame:
    """Merge fragments level by level and return the closed runs from all levels."""
    levels = [leaves]
    parent = F.expr(f"node DIV {fan_in}").alias("node")
    child = F.struct("node", F.struct(*_BOUNDARY_STATE_TYPE.names).alias("ends"))
    children = F.sort_array(F.collect_list(child)).ends.alias("children")
    while last_node:
        sibling_groups = levels[-1].groupBy("doc_id", "split_id", parent).agg(children)
        levels.append(
            stage(sibling_groups.mapInArrow(_merge_fragments, _FRAGMENTS_SCHEMA))
        )
        last_node //= fan_in
    closed_runs = union_all(
        level.select("doc_id", "split_id", F.inline("closed")) for level in levels
    )
    rejected_docs = stage_with_metrics(
        levels[-1].filter("NOT faithful").select("doc_id", "split_id")
    )
    if not rejected_docs.count:
        return closed_runs
    empty_runs = rejected_docs.rows.withColumns(
        {"start": F.lit(0), "tokens": F.lit(b"")}
    )
    return prefiltered_anti_join(closed_runs, rejected_docs, ["split_id"]).unionByName(
        empty_runs
    )


def _iter_run_slices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, TokenRuns]]:
    for batch in batches:
        for row_slice in slice_by_text_size(batch["tokens"]):
            yield batch[row_slice], TokenRuns.unpack(batch["tokens"][row_slice])


def _extract_groups(batches: Batches, widths: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, runs in _iter_run_slices(batches):
        last_a, last_b = runs.last_tokens()
        is_a = runs.tokens & 1 == 0
        token_ids = (runs.tokens >> 1).astype(np.int32)
        rows = owners(np.diff(np.searchsorted(last_b, runs.borders)))
        first_a = np.append(0, last_b + 1)[:-1]
        byte_offsets = counts_to_offsets(widths[runs.tokens] * is_a)
        shift = (batch["start"].to_numpy() - byte_offsets[runs.borders[:-1]])[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": shift + byte_offsets[first_a],
                "end": shift + byte_offsets[last_b],
                "a_ids": to_list_array(token_ids[is_a], last_a - first_a + 1),
                "b_ids": to_list_array(token_ids[~is_a], last_b - last_a),
            }
        )


def _pack_link_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _count_links(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = pa.table({"link": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)})
    for _, runs in _iter_run_slices(batches):
        links = _pack_link_keys(
            *(runs.tokens[last_indices] >> 1 for last_indices in runs.last_tokens())
        )
        batch_counts = pa.table(pc.value_counts(links).flatten(), schema=totals.schema)
        by_link = pa.concat_tables([totals, batch_counts]).group_by(
            "link", use_threads=False
        )
        totals = by_link.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
    yield from totals.to_batches()


def _compute_metrics(
    runs: TokenRuns, link_keys: np.ndarray, counts: np.ndarray, is_best: np.ndarray
) -> pa.Array:
    last_a, last_b = runs.last_tokens()
    links = pc.dictionary_encode(
        _pack_link_keys(runs.tokens[last_a] >> 1, runs.tokens[last_b] >> 1)
    )
    link_indices = np.searchsorted(link_keys, links.dictionary.to_numpy())[
        links.indices.to_numpy()
    ]
    group_offsets = np.searchsorted(last_b, runs.borders)
    n_b = sums(last_b - last_a, group_offsets)
    n_groups = np.diff(group_offsets)
    sizes = [np.diff(runs.borders) - n_b, n_b, n_groups, n_groups]
    scores = [
        sums(is_best[link_indices], group_offsets),
        sums(counts[link_indices], group_offsets),
    ]
    return pa.StructArray.from_arrays(sizes + scores, FIGURES)
