"""Tokenize text with a ``tokenizers`` vocabulary file, serializing each token id as four little-endian bytes."""

import json
import os
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillmark.llm.batches import batch_udf, to_utf8_buffer
from tillmark.llm.columns import sanitize_utf8

ID_TYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each Python worker caches token ids for about this many words, or fewer if long words hit the byte limit first.
REMEMBERED_WORDS = 1 << 19
_ID_CACHE_BYTES = 16 << 20

_SLICE_BYTES = 3 << 20
_WORDS_PER_CALL = 256
_SPACE = ord(" ")


def default_tokenizer_file() -> str:
    """Return the path of the default byte-level vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def token_windows(
    text: Column | str, tokenizer_file: str, window: int, end_id: int
) -> Column:
    """Tokenize the full text, append ``end_id``, and split the ids into windows. Only the last may be shorter.

    No other special token is added, and null is treated as empty text. The tokenizer file is read on the driver and
    broadcast, so executors don't need access to it.
    """
    definition = SparkSession.active().sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    encode_udf = batch_udf(
        partial(_encode_windows, definition, window, end_id),
        "array<binary>",
        _SLICE_BYTES,
    )
    return encode_udf(sanitize_utf8(text))


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            (self._ids([text or ""]).tobytes() for text in texts.to_pylist()),
            pa.large_binary(),
        )

    def _ids(self, texts) -> np.ndarray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encode([text])[0].ids for text in texts), ID_TYPE
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, which is many times faster and gives the same ids for byte-level BPE.

    The pre-tokenizer regex never joins a space to a preceding visible character, so it is safe to split at such spaces.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._word_ids = pa.array([], pa.large_binary())

    @staticmethod
    def suits(definition: str) -> bool:
        """Return whether the tokenizer uses the ByteLevel regex and each token maps exactly to its input bytes."""
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        added_tokens_supported = all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", ())
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
            and not any(
                map(
                    model.get,
                    (
                        "dropout",
                        "unk_token",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                    ),
                )
            )
            and "merges" in model
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and added_tokens_supported
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_utf8_buffer(texts)
        word_offsets = _find_word_bounds(data, text_offsets)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_utf8_buffer(
            self._ids_of_distinct(words.dictionary).take(words.indices)
        )
        return _to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        # Build the hash table on this batch's words and probe it with the cache, since the cache is much larger.
        match_indices = pc.index_in(self._words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_ids = self._encode_words(words.take(miss_indices))
        ids = pa.concat_arrays(
            [self._word_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            len(self._words) < REMEMBERED_WORDS
            and self._word_ids.nbytes < _ID_CACHE_BYTES
        ):
            self._words = pa.concat_arrays([self._words, words.take(miss_indices)])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Batch words with safe boundaries into one tokenizer call, then split the ids per word by token length."""
        data, word_offsets = to_utf8_buffer(words)
        unsafe_offsets = np.setdiff1d(
            word_offsets, _find_word_bounds(data, word_offsets[:0]), assume_unique=True
        )
        batch_offsets = np.unique(
            np.concatenate(
                [unsafe_offsets, word_offsets[::_WORDS_PER_CALL], word_offsets[-1:]]
            )
        ).tolist()
        ids = self._ids(
            data[start:end].tobytes().decode() for start, end in pairwise(batch_offsets)
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, "right"
        )
        return _to_binary_array(ids, id_offsets * ID_TYPE.itemsize)


def _find_word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces after visible ASCII or a character from U+00C0 to U+07FF."""
    is_visible = (data > _SPACE) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (data[1:] == _SPACE)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    return (
        WordEncoder(definition)
        if WordEncoder.suits(definition)
        else TextEncoder(definition)
    )


def _encode_windows(
    definition: Broadcast, window: int, end_id: int, texts: pa.Array
) -> list[list[bytes]]:
    end_token = np.array(end_id, ID_TYPE).tobytes()
    bytes_per_window = window * ID_TYPE.itemsize
    encoded_texts = (
        ids + end_token
        for ids in _get_encoder(definition.value).encode(texts).to_pylist()
    )
    return [
        [
            ids[start : start + bytes_per_window]
            for start in range(0, len(ids), bytes_per_window)
        ]
        for ids in encoded_texts
    ]
