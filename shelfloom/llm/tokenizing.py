"""Encode texts to token ids from a tokenizer file, caching the ids of distinct words per worker."""

from __future__ import annotations

import codecs
import json
import re
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Token, Tokenizer

from shelfloom.llm.batches import to_binary_array, to_bytes_and_offsets

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PIECE_BYTES = 32

# An optional space followed by UTF-8 encoded Latin-1 letters.
_PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)
# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# Appending this protobuf field to a serialized model disables the dummy prefix (a leading space).
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class Encoder(ABC):
    """Caching encoder whose ids exactly match tokenizing whole texts, with no special tokens added.

    Most tokenizers never merge across the positions from ``find_word_boundaries``. When that is
    guaranteed, texts are split there and ids are cached per piece. Otherwise texts are not split.
    """

    def __init__(self, vocabulary_size: int, cuts_words: bool):
        self.vocabulary_size = vocabulary_size
        self.cuts_words = cuts_words
        self.dtype = np.dtype("H" if vocabulary_size <= 2**16 else "I")

    def encode(
        self, texts: pa.Array, memo: dict[bytes, bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        ids, offsets = convert_pieces_cached(
            texts, self.cuts_words, self._packed_ids, memo
        )
        return ids.view(self.dtype), offsets // self.dtype.itemsize

    @abstractmethod
    def ids_of(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode each piece independently and return its token ids."""

    @abstractmethod
    def spellings(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by token id."""

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        typecode = self.dtype.char
        return [array(typecode, ids).tobytes() for ids in self.ids_of(pieces)]


def convert_pieces_cached(
    texts: pa.Array,
    cuts_words: bool,
    convert: Callable[[list[bytes]], list[bytes]],
    memo: dict[bytes, bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``convert`` to the text pieces and return the concatenated bytes and per-text offsets.

    ``memo`` is a bounded cache of converted pieces. It starts empty and is reused across calls.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_boundary = (
        find_word_boundaries(data) if cuts_words else np.zeros(len(data) + 1, bool)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
    pieces = dict_encoded.dictionary.to_pylist()
    results = list(map(memo.get, pieces))
    cache_misses = [i for i, result in enumerate(results) if result is None]
    for i, result in zip(cache_misses, convert([pieces[i] for i in cache_misses])):
        results[i] = result
        if len(memo) < _MAX_CACHE_ENTRIES and len(pieces[i]) <= _MAX_CACHED_PIECE_BYTES:
            memo[pieces[i]] = result
    output, piece_offsets = to_bytes_and_offsets(
        pa.array(results, pa.large_binary()).take(dict_encoded.indices)
    )
    return output, piece_offsets[np.searchsorted(boundaries, offsets)]


def open_encoder(path: str, *, plain_text: bool = False) -> Encoder:
    """Load an encoder from a SentencePiece ``.model`` file or a ``tokenizers`` JSON file."""
    return (
        SentencePieceEncoder(path)
        if path.endswith(".model")
        else JsonEncoder(path, plain_text)
    )


class SentencePieceEncoder(Encoder):
    """SentencePiece encoder with no dummy prefix. Callers add the leading space if needed."""

    def __init__(self, model_file: str):
        self._model = Path(model_file).read_bytes() + _NO_DUMMY_PREFIX
        preserves_spaces = self._open().normalize(" a  b ") == "▁a▁▁b▁"
        data, offsets = to_bytes_and_offsets(pa.array(self.spellings()))
        is_inner_boundary = find_word_boundaries(data)
        is_inner_boundary[offsets] = False
        super().__init__(
            len(offsets) - 1, preserves_spaces and not is_inner_boundary.any()
        )

    def spellings(self) -> list[bytes]:
        model = self._open()
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                map(model.id_to_piece, range(model.vocab_size()))
            )
        ]

    def ids_of(self, pieces: list[bytes]) -> list[list[int]]:
        return self._processor.encode(
            [piece.decode() for piece in pieces], num_threads=1
        )

    def _open(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    _processor = cached_property(_open)


class JsonEncoder(Encoder):
    """Encoder for a ``tokenizers`` file. ``plain_text`` encodes special tokens as regular text."""

    def __init__(self, tokenizer_file: str, plain_text: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._plain_text = plain_text
        max_token_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        super().__init__(
            max_token_id + 1, _respects_word_boundaries(json.loads(self._definition))
        )

    def spellings(self) -> list[bytes]:
        """Decode the entries of a byte-level vocabulary. Added tokens use their literal content."""
        tokenizer = Tokenizer.from_str(self._definition)
        token_bytes = [b""] * self.vocabulary_size
        char_to_byte = {char: bytes([byte]) for byte, char in enumerate(_BYTE_ALPHABET)}
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
            token_bytes[token_id] = b"".join(
                char_to_byte.get(char) or char.encode() for char in token
            )
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            token_bytes[token_id] = added_token.content.encode()
        return token_bytes

    def ids_of(self, pieces: list[bytes]) -> list[list[int]]:
        return list(map(self._encode, pieces))

    def _encode(self, piece: bytes) -> list[int]:
        if self.cuts_words and _PLAIN_WORD_PATTERN.fullmatch(piece):
            # Skip the pre-tokenizer: it would not split this, and takes twice as long as the model.
            byte_level_text, _ = codecs.charmap_decode(piece, "strict", _BYTE_ALPHABET)
            return [token.id for token in self._tokenize(byte_level_text)]
        return self._tokenizer.encode(piece.decode(), add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_text
        return tokenizer

    @cached_property
    def _tokenize(self) -> Callable[[str], list[Token]]:
        return self._tokenizer.model.tokenize


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether splitting at ``find_word_boundaries`` preserves this tokenizer's ids."""

    def prevents_splitting(added_token: dict) -> bool:
        content = added_token["content"].encode()
        depends_on_context = (
            added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
        )
        matches_within_word = _PLAIN_WORD_PATTERN.fullmatch(content + b"a")
        return (
            depends_on_context
            or matches_within_word
            or find_word_boundaries(np.frombuffer(content, np.uint8)).any()
        )

    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(map(prevents_splitting, config.get("added_tokens", ())))
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where a space or line feed follows a word, or ``.`` or ``,`` follows an ASCII letter."""
    is_non_space = data > 0x20
    # Characters with these UTF-8 lead bytes may be whitespace, so never split after them.
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= data[:-2] - 0xE1 > 2
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & ((after == 0x20) | (after == 0x0A))
    is_boundary[1:-1] |= ((before | 0x20) - ord("a") < 26) & (
        (after == ord(".")) | (after == ord(","))
    )
    return is_boundary
