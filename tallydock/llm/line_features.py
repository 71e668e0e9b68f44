"""Line-level composition and repetition features for the quality classifier. No word list is used."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from tallydock.llm.arrays import find_run_offsets, sum_segments, hash_windows
from tallydock.llm.texts import Words

FEATURES = (
    "log_characters",
    "log_word_length",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "short_words",
    "doubled_words",
    "repeated_phrases",
    "starts_with_capital",
    "ends_a_sentence",
)

# UTF-8 lead bytes of each character class. Non-ASCII symbols are Latin-1 signs, the punctuation, arrow and
# box-drawing blocks, compatibility forms and emoji; all other characters count as letters.
_CHAR_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~"
    + bytes([*range(0x09), *range(0x0E, 0x20), 0x7F, 0xC2, 0xE2, 0xEF, 0xF0]),
    "continuations": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CHAR_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_CHAR_CLASSES.values(), 1):
    _BYTE_TO_CHAR_CLASS[list(_members)] = _number

_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``FEATURES`` and non-whitespace character count of each non-blank line, and line counts per text."""
    words = Words.of(texts)
    data, hashes = words.data, words.hashes()
    line_starts = np.searchsorted(
        words.starts, np.append(0, np.flatnonzero(data == ord("\n")))
    )
    word_offsets = line_starts[find_run_offsets(line_starts)[:-1]]
    byte_offsets = np.append(words.starts, len(data))[word_offsets]
    n_words = np.diff(word_offsets)

    class_ids = _BYTE_TO_CHAR_CLASS.take(data)
    classified_positions = np.flatnonzero(class_ids > 0)
    class_ids, class_offsets = class_ids[classified_positions], np.searchsorted(
        classified_positions, byte_offsets
    )
    class_counts = {
        name: sum_segments(class_ids == class_id, class_offsets)
        for class_id, name in enumerate(_CHAR_CLASSES, 1)
    }
    n_chars = np.maximum(
        sum_segments(words.ends - words.starts, word_offsets)
        - class_counts.pop("continuations"),
        1,
    )

    # Repetition is checked against all preceding words of the same text, never across texts.
    text_start = np.repeat(words.offsets[:-1], words.counts)
    word_positions = np.arange(len(hashes)) - text_start
    trailing_hashes = np.roll(hash_windows(hashes, _PHRASE_WORDS), _PHRASE_WORDS - 1)
    phrase_hashes = np.where(
        word_positions >= _PHRASE_WORDS - 1, trailing_hashes, hashes
    )
    word_masks = {
        "short_words": words.ends - words.starts <= _SHORT_WORD_BYTES,
        "doubled_words": (hashes == np.roll(hashes, 1)) & (word_positions > 0),
        "repeated_phrases": pd.Index(
            phrase_hashes.view(np.int64) + text_start
        ).duplicated(),
    }

    # The square root spreads out small ratios, making a few occurrences easier to distinguish from none.
    features = {name: np.sqrt(count / n_chars) for name, count in class_counts.items()}
    features |= {
        name: np.sqrt(sum_segments(mask, word_offsets) / n_words)
        for name, mask in word_masks.items()
    }
    features |= {
        "log_characters": np.log(n_chars),
        "log_word_length": np.log(n_chars / n_words),
        "starts_with_capital": np.isin(
            data[byte_offsets[:-1]], list(_CHAR_CLASSES["capitals"])
        ),
        "ends_a_sentence": np.isin(
            data[words.ends[word_offsets[1:] - 1] - 1], list(b'.!?"')
        ),
    }
    matrix = np.column_stack([features[name] for name in FEATURES])
    return matrix, n_chars, np.diff(np.searchsorted(word_offsets, words.offsets))
