from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfloom.llm.elias_fano import EliasFano, encode
from shelfloom.llm.token_files import ShardReader, read_tokens, write_tokens
from shelfloom.llm.tokenizing import JsonEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, table

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_BPE_PATH = str(TOKENIZER_DIR / "byte_bpe_50k.json")
TEXT_FRAGMENTS = [*"ab Z.,'\n\n\t\r1éíàß×日😀\u00a0\u0085\u2003\u3000\u2029\x1c\x00"]
TEXT_FRAGMENTS += ["  ", "'s", "<|endoftext|>"]


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1))
    | st.lists(st.integers(0, 40), max_size=600)
)
@settings(deadline=None)
def test_elias_fano_round_trip_and_select(values):
    values.sort()
    sequence = EliasFano(encode(values))
    assert sequence.decode().tolist() == list(sequence) == values


def test_elias_fano_size_is_near_optimal_and_select_works_across_samples():
    offsets = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    offsets[30_000:] += 5_000_000
    encoded = encode(offsets)
    assert 8 * len(encoded) / len(offsets) < np.log2(offsets[-1] / len(offsets)) + 2.2
    assert [EliasFano(encoded)[i] for i in range(0, 50_000, 85)] == offsets[
        ::85
    ].tolist()
    with pytest.raises(ValueError):
        encode([2, 1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_encoding(name):
    path = str(TOKENIZER_DIR / name)
    encoder = JsonEncoder(path)
    reference_tokenizer = Tokenizer.from_file(path)
    cache = {}

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts), cache)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_token_files_contain_all_documents_in_order(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, n)) for n in [*range(300), 400_000]),
    ]
    rows = [*zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts)]
    rows += [(5, "b"), (5, "a"), (5, "a"), (None, "no id")]
    docs = table(spark, rows, "doc_id long, text string")
    output_dir = str(tmp_path / "token files")
    manifest = write_tokens(
        docs, output_dir, BYTE_BPE_PATH, end_id=2, shard_tokens=1000
    )

    def sort_key(row: tuple) -> tuple:
        return row[0] is not None, row[0], zlib.crc32((row[1] or "").encode())

    reference_tokenizer = Tokenizer.from_file(BYTE_BPE_PATH)
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        start += len(ids)
    # The reader must ignore orphan files left by failed task attempts.
    Path(output_dir, "shards", "000000-0000-lost.tokens").write_bytes(b"xx")
    assert [
        tuple(row) for row in read_tokens(spark, output_dir).orderBy("start").collect()
    ] == expected

    entries = manifest.orderBy("first_token").collect()
    assert len(entries) > 1
    raw = b"".join(
        Path(output_dir, "shards", f"{e.name}.tokens").read_bytes() for e in entries
    )
    assert np.frombuffer(raw, "<u2").tolist() == [
        id_ for row in expected for id_ in row[-1]
    ]
    shards = [ShardReader(output_dir, entry.name, entry.id_bytes) for entry in entries]
    lookup_results = [shard[i].tolist() for shard in shards for i in shard.places_of(5)]
    assert lookup_results == [row[-1] for row in expected if row[0] == 5]
    with pytest.raises(FileExistsError):
        write_tokens(docs, output_dir, BYTE_BPE_PATH, end_id=2)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), BYTE_BPE_PATH, end_id=2)
    assert read_tokens(spark, str(tmp_path)).count() == 0
