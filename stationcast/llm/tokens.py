"""Encode text to token ids with a pretrained ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from itertools import batched, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stationcast.llm.corpus import map_text_batches

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Per-worker limit on cached words; words that don't fit are re-encoded when they recur.
MAX_CACHED_WORDS = 750_000
WORDS_PER_CALL = 256
# Encodes differently as a whole than word by word if the tokenizer encodes whitespace or merges across it.
PROBE_TEXT = "It's  the end.\n\tOf 12 été, \u0301a ΟΔΟΣ (new york) \r\n"

# A plain word is Latin-1 letters followed by punctuation that cannot start a contraction or a special token.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION_MARKS = "".join(char for char in string.punctuation if char not in "'<[")


class _WordCache:
    """Memoize a word encoding function, caching up to ``MAX_CACHED_WORDS`` distinct words."""

    def __init__(self, encode_fn: Callable[[tuple[str, ...]], pa.ListArray]):
        self.encode = encode_fn
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        dict_array = pa.concat_arrays([self.words, words]).dictionary_encode()
        uncached = dict_array.dictionary[len(self.words) :]
        indices = dict_array.indices[len(self.words) :]
        ids = pa.concat_arrays(
            [self.ids, *map(self.encode, batched(uncached.to_pylist(), WORDS_PER_CALL))]
        )
        self.words, self.ids = (
            dict_array.dictionary[:MAX_CACHED_WORDS],
            ids[:MAX_CACHED_WORDS],
        )
        return ids.take(indices)


class Encoder:
    """Encode texts without special tokens, using two fast paths when they match the tokenizer on probe inputs.

    If the tokenizer drops whitespace, each distinct word is encoded once. If it also only lowercases plain words and
    splits off their punctuation, their letters go directly to its model, skipping the much slower normalization and
    pre-tokenization steps.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.stems, self.others = _WordCache(self._encode_stems), _WordCache(
            self._encode_words
        )

        self.by_word = (
            self._encode_texts([PROBE_TEXT])
            .flatten()
            .equals(self._encode_texts(PROBE_TEXT.split()).flatten())
        )
        probes = [
            f"{letter}he{letter}{punct}{punct}"
            for letter, punct in zip(LETTERS, cycle(["", *PUNCTUATION_MARKS]))
        ]
        self.by_stem = bool(suffix) and self._look_up_by_stem(pa.array(probes)).equals(
            self._encode_texts(probes)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the ``len(texts) + 1`` offsets that delimit each text's ids."""
        if not self.by_word:
            ids = self._encode_texts(texts.to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.flatten().dictionary_encode()
        ids = (self._look_up_by_stem if self.by_stem else self.others)(
            dict_array.dictionary
        ).take(dict_array.indices)
        # Arrow's memory pool would otherwise retain the freed hash tables on top of NumPy's upcoming allocations.
        pa.default_memory_pool().release_unused()
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets.to_numpy()]

    def _look_up_by_stem(self, words: pa.Array) -> pa.ListArray:
        stripped = pc.ascii_rtrim(words, PUNCTUATION_MARKS)
        is_plain = pc.equal(pc.utf8_ltrim(stripped, LETTERS), "")
        stem_ids = self.stems(pc.utf8_lower(pc.if_else(is_plain, stripped, "")))
        remainder_ids = self.others(
            pc.if_else(is_plain, pc.utf8_ltrim(words, LETTERS), words)
        )
        interleaved = pa.concat_arrays([stem_ids, remainder_ids]).take(
            np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(interleaved.offsets[::2], interleaved.values)

    def _encode_stems(self, stems: tuple[str, ...]) -> pa.ListArray:
        (encoding,) = self.model.encode_batch_fast(
            [stems], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1).astype(np.int32)
        # An empty stem produces no tokens, so it repeats the previous offset.
        return pa.ListArray.from_arrays(
            offsets.take(np.cumsum([0, *map(bool, stems)]), mode="clip"), ids
        )

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            TOKEN_IDS_TYPE,
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that tasks call to get their worker's encoder.

    The file is read on the driver, from ``$TOKENIZER_DIR`` by default.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # A broadcast value outlives the task, so later tasks on this worker reuse the word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]

    return get_encoder


def token_count(spark: SparkSession, path: str | None = None) -> Column:
    """Return a column with the number of tokens in ``text``, or 0 if it is null or empty."""
    get_encoder = broadcast_encoder(spark, path)
    return map_text_batches(
        lambda texts: pa.array(np.diff(get_encoder().encode(texts)[1]), pa.int64()),
        "long",
        limit=16 << 20,
    )
