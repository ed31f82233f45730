"""Line-level features for the quality model: character and repetition statistics of each line and its neighbours."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.corpus import TokenizedTexts, sizes_to_group_ids, mix64

# The fraction of a line's bytes in each of these classes is a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>{}[]^~\\",
)
SENTENCE_ENDS = b".!?\"')"
FEATURE_COUNT = len(CHARACTER_CLASSES) + 9


class LineFeatures(NamedTuple):
    """One entry per non-blank line: text index, line number, total word bytes, first-line flag and feature vector."""

    texts: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    is_first: np.ndarray
    features: np.ndarray


def _count_occurrences(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return how often each hash occurs within its group."""
    codes = pc.dictionary_encode(
        hashes + mix64(group_ids.astype(np.uint64))
    ).indices.to_numpy()
    return np.bincount(codes)[codes]


def _compute_line_features(
    words: TokenizedTexts, line_bounds: np.ndarray, line_text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the length and features of every line delimited by ``line_bounds``, including blank lines."""
    word_counts = words.counts(line_bounds)
    hashes = words.hashes()
    word_line_ids = sizes_to_group_ids(word_counts)
    word_text_ids = line_text_ids[word_line_ids]
    lengths = np.bincount(word_line_ids, words.ends - words.starts, len(word_counts))

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(word_line_ids, word_values, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    def lag_hashes(lag: int) -> np.ndarray:
        """Return the hash of the word ``lag`` positions earlier, or 0 at the start of a text."""
        return np.where(
            np.roll(word_text_ids, lag) == word_text_ids,
            np.pad(hashes, (lag, 0))[:-lag],
            0,
        )

    byte_to_class = np.full(256, len(CHARACTER_CLASSES), np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class[words.data]
    positions = np.flatnonzero(class_ids < len(CHARACTER_CLASSES))
    flat_indices = (np.searchsorted(line_bounds, positions, side="right") - 1) * len(
        CHARACTER_CLASSES
    ) + class_ids[positions]
    class_counts = np.bincount(
        flat_indices, minlength=len(word_counts) * len(CHARACTER_CLASSES)
    ).reshape(-1, len(CHARACTER_CLASSES))

    last_bytes = words.data[words.ends - 1]
    trigram_hashes = hashes + mix64(lag_hashes(1) + mix64(lag_hashes(2)))
    is_last_word = np.diff(word_line_ids, append=-1) != 0
    line_hashes = np.diff(
        np.pad(np.cumsum(hashes), (1, 0))[np.append(0, np.cumsum(word_counts))]
    )
    features = [
        np.sqrt(class_counts / np.maximum(lengths, 1)[:, None]),
        np.log1p(word_counts),
        np.log1p(lengths / np.maximum(word_counts, 1)),
        mean_per_line(is_last_word & np.isin(last_bytes, list(SENTENCE_ENDS))) > 0,
        mean_per_line(
            np.isin(last_bytes, list("".join(CHARACTER_CLASSES[-2:]).encode()))
        ),
        mean_per_line(words.ends - words.starts <= 3),
        mean_per_line(hashes == lag_hashes(1)),
        mean_per_line(1 / _count_occurrences(hashes, word_line_ids)),
        mean_per_line(_count_occurrences(trigram_hashes, word_text_ids) > 1),
        np.log(_count_occurrences(line_hashes, line_text_ids)),
    ]
    return lengths, np.column_stack(features).astype(np.float32)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    words = TokenizedTexts.of(texts)
    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    first_lines = np.searchsorted(line_bounds, words.text_bounds)
    line_text_ids = sizes_to_group_ids(np.diff(first_lines))
    lengths, features = _compute_line_features(words, line_bounds, line_text_ids)

    non_blank = np.flatnonzero(lengths)
    text_ids = line_text_ids[non_blank]
    return LineFeatures(
        text_ids,
        non_blank - first_lines[text_ids],
        lengths[non_blank],
        np.diff(text_ids, prepend=-1) != 0,
        features[non_blank],
    )


def add_neighbour_features(features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, plus first-line and last-line flags, to each line's features.

    A line's own features are used in place of a missing neighbour's.
    """
    indices = np.arange(len(features))
    is_last = np.roll(is_first, -1)
    return np.column_stack(
        [
            features,
            features[indices - ~is_first],
            features[indices + ~is_last],
            is_first,
            is_last,
        ]
    )
