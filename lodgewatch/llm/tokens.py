"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from lodgewatch.llm.batches import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    decode_strings,
)

ID_TYPE = np.dtype("<u4")
# Larger slices contain more repeated words, so they benefit more from deduplication.
TOKEN_SLICE_BYTES = 4 << 20
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 200

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file to the executors. The default is byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    tokenizer_path = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return spark.sparkContext.broadcast(
        {"definition": tokenizer_path.read_text(encoding="utf-8")}
    )


def get_worker_encoder(tokenizer: Broadcast) -> "TextEncoder":
    """Return the encoder for a `broadcast_tokenizer` result, cached per worker so later tasks reuse its word cache."""
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = TextEncoder(worker_state["definition"])
    return worker_state["encoder"]


class TextEncoder:
    """Encodes texts to the same ids as tokenizing each full text without adding special tokens.

    A byte-level tokenizer never merges across the space before a word, so texts are split there and each distinct
    word is encoded once, which is several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts are treated as empty."""
        if self._token_bytes is None:
            return self._encode_whole(decode_strings(texts))
        data, offsets = flatten_to_bytes(
            pa.array(decode_strings(texts), pa.large_string())
        )
        boundaries = _word_starts(data, offsets)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = binary_array(boundaries, data).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        pa.default_memory_pool().release_unused()
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), sizes_to_offsets(
            list(map(len, ids))
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each distinct word's token ids as bytes. The cache never evicts, since common words appear early."""
        positions = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(positions < 0)
        positions[positions < 0] = len(self._words) + np.arange(len(uncached_words))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, uncached_words])[:WORD_CACHE_SIZE],
            word_ids[:WORD_CACHE_SIZE],
        )
        return word_ids.take(positions)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids by word using the token byte lengths."""
        data, offsets = flatten_to_bytes(words)
        is_batch_start = ~_word_starts(data, offsets)[offsets]
        is_batch_start[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            decode_strings(binary_array(offsets[is_batch_start], data))
        )
        return binary_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * ID_TYPE.itemsize,
            ids,
        )


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces followed by a visible character in the same text."""
    is_visible = np.arange(256) > ord(" ")
    is_visible[_UNICODE_SPACE_LEAD_BYTES] = False
    is_word_start = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start[space_positions] = is_visible[data[space_positions + 1]]
    is_word_start[offsets - 1] = False
    return is_word_start


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, or None unless the tokenizer preserves all bytes and splits before every word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    consumes_spaces = any(
        token.lstrip or token.rstrip or " " in token.content
        for token in added_tokens.values()
    )
    vocabulary = tokenizer.get_vocab()
    if (
        not is_byte_level
        or tokenizer.normalizer
        or consumes_spaces
        or not vocabulary.keys() >= set(pre_tokenizer.alphabet())
    ):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes
