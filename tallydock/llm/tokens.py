"""Tokenize documents with a ``tokenizers`` tokenizer file, encoding each distinct word once per task."""

import json
import os
from array import array
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallydock.llm.arrays import (
    to_list_array,
    from_list_array,
    slice_by_size,
    sum_segments,
)
from tallydock.llm.frames import select_id_and_text, deduplicate_by_id
from tallydock.llm.texts import to_binary_array, byte_sizes, is_space, concat_text_bytes

_CHUNK_BYTES = 4 << 20

# A task's word cache is cleared once it holds more distinct words than this.
_MAX_CACHED_WORDS = 1 << 20

# The two tokenizer file configurations in which no token spans a word boundary: byte-level with the
# leading space preserved, and lowercased with whitespace removed.
_BYTE_LEVEL_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
}
_LOWERCASE_WORD_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# Latin letters with an optional leading space. Neither pre-tokenizer splits such a word.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Punctuation that both pre-tokenizers split from the preceding letters.
_PUNCTUATION = ".,!?;:#$%&*"

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id, select ``doc_id`` and ``text``, and replace invalid UTF-8 with U+FFFD."""
    return select_id_and_text(deduplicate_by_id(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )


class DocumentEncoder:
    """Encodes each document as its token ids followed by ``end_id``. No other special token is added.

    The tokenizer file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        config = json.loads(self._definition)
        split_config = {key: config[key] for key in _BYTE_LEVEL_CONFIG}
        added_tokens_safe = all(
            _is_unsplittable(token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
        self._by_word = (
            split_config in (_BYTE_LEVEL_CONFIG, _LOWERCASE_WORD_CONFIG)
            and added_tokens_safe
        )
        self._lower_case = split_config == _LOWERCASE_WORD_CONFIG

    def __call__(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (document ids, flattened token ids, token count per document) for each chunk, in input order."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _WordCache(tokenizer, self._lower_case)
        for batch in batches:
            for chunk in slice_by_size(byte_sizes(batch["text"]), _CHUNK_BYTES):
                texts = batch["text"][chunk].fill_null("")
                ids, counts = (
                    cache.encode(texts)
                    if self._by_word
                    else from_list_array(_encode_texts(tokenizer, texts))
                )
                yield batch["doc_id"][chunk].to_numpy(), np.insert(
                    ids, np.cumsum(counts), self._end_id
                ), counts + 1


class _WordCache:
    """Per-task cache of token ids by word. A word includes its leading whitespace."""

    def __init__(self, tokenizer: Tokenizer, lower_case: bool):
        self._tokenizer = tokenizer
        self._lower_case = lower_case
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget()
        data, offsets = concat_text_bytes(texts, after=b"")
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._places_of(words.dictionary.view(pa.large_string()))
        ids, counts = from_list_array(self._ids.take(cache_indices).take(words.indices))
        return ids, sum_segments(counts, np.searchsorted(boundaries, offsets))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), _to_id_list_array([])

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            distinct_words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain_words = distinct_words.take(misses[is_plain])
        other_words = distinct_words.take(misses[~is_plain])
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, plain_words, other_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                self._encoded_plain(plain_words),
                _encode_texts(self._tokenizer, other_words),
            ]
        )
        return cache_indices

    def _encoded_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the tokenizer's model, which cuts encoding time by two thirds."""
        data, offsets = concat_text_bytes(
            pc.utf8_lower(pc.utf8_ltrim(words, " ")) if self._lower_case else words
        )
        *byte_level_words, _ = (
            _BYTE_TO_UNICODE[data[: offsets[-1]]]
            .tobytes()
            .decode("utf-16-le")
            .split(chr(_BYTE_TO_UNICODE[ord("\n")]))
        )
        ids, counts = array("I"), array("q")
        for tokens in map(self._tokenizer.model.tokenize, byte_level_words):
            counts.append(len(tokens))
            ids.extend([token.id for token in tokens])
        return to_list_array(np.array(ids, np.uint32), np.array(counts))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return _to_id_list_array(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
    )


def _to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    return pa.array(id_lists, pa.list_(pa.uint32()))


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of word boundaries that no token can span.

    Word boundaries fall before whitespace that follows a visible character, after a line feed between two visible
    characters, and before punctuation that follows a Latin letter. Missing one only results in a longer cached word.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = prev_bytes - np.uint8(0x21) < 0x7F - 0x21
    is_letter = (prev_bytes | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    # Two-byte characters from U+00C0 onward are never whitespace, and up to U+00FF all but × and ÷ are letters.
    is_visible[1:] |= data[:-2] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_letter[1:] |= (
        (data[:-2] == 0xC3) & (prev_bytes[1:] != 0x97) & (prev_bytes[1:] != 0xB7)
    )
    is_punctuation = reduce(
        np.logical_or, (next_bytes == ord(character) for character in _PUNCTUATION)
    )
    is_boundary = np.append(
        False, (is_visible & is_space(next_bytes)) | (is_letter & is_punctuation)
    )
    is_boundary[2:-1] |= (
        is_visible[:-2]
        & (next_bytes[:-2] == ord("\n"))
        & (is_visible[2:] | (prev_bytes[2:] == 0xC3))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary[: offsets[-1] + 1])


def _is_unsplittable(token: str) -> bool:
    """Return whether a special token is free of characters that could create a word boundary inside it."""
    return not any(
        character.isspace() or character in _PUNCTUATION for character in token
    )
