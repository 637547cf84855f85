"""Encode text columns as token ids using a ``tokenizers`` vocabulary file."""

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quotemill.llm.columnar import (
    RaggedArray,
    as_binary,
    as_bytes,
    hash_spans,
    lengths_to_offsets,
)

TOKEN = np.dtype("<u4")
WORDS_PER_CALL = 512
MEMO_BYTES = 128 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    A relative ``file`` is resolved against ``TOKENIZER_DIR``. Set ``drops_white_space`` for
    a tokenizer that splits on whitespace and discards it: each distinct word is then encoded only
    once, which gives the same ids many times faster.
    """

    file: str
    end_id: int
    drops_white_space: bool = False


class ByteStringPool:
    """An append-only pool of byte strings with stable indices. Index 0 is the empty string."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self._offsets)

    def extend(self, items: pa.Array) -> None:
        values, offsets = as_bytes(items)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += values.data

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        items = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        )
        return items.take(indices)


class WordTokenCache:
    """A cache of token ids per word. Lookups are by hash, with a byte comparison for collisions."""

    def __init__(self) -> None:
        self._words = ByteStringPool()
        self._ids = ByteStringPool()
        # Store the empty word under the maximum hash as a sentinel, so searches stay in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._numbers = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes
            for part in (self._words, self._ids, self._hashes, self._numbers)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any cache misses."""
        data, offsets = as_bytes(words)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        pool_indices = self._numbers[positions]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(pool_indices), words.cast(pa.large_binary()))
        )

        pool_indices[misses] = len(self._numbers) + np.arange(len(misses))
        for start in range(0, len(misses), WORDS_PER_CALL):
            chunk = words.take(misses[start : start + WORDS_PER_CALL])
            self._ids.extend(encode(chunk))
            self._words.extend(chunk)
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._numbers = np.insert(
            self._numbers, positions[misses], pool_indices[misses]
        )
        return self._ids.take(pool_indices[np.argsort(order)])


class Encoder:
    """Encodes texts on executors. The tokenizer file is read on the driver and broadcast."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        path = Path(os.environ.get("TOKENIZER_DIR", ""), vocabulary.file)
        self.vocabulary = vocabulary
        # Python workers reuse broadcast values across tasks, so this doubles as a per-worker cache.
        self._cache = spark.sparkContext.broadcast(
            {"definition": path.read_text(encoding="utf-8")}
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text without truncation and append ``end_id``. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self.vocabulary.drops_white_space:
            ids, offsets = self._encode_by_words(texts)
        else:
            ids, offsets = self._encode_whole(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.vocabulary.end_id)
        return RaggedArray(terminated_ids, offsets + np.arange(len(offsets)))

    @property
    def _tokenizer(self) -> Tokenizer:
        cache = self._cache.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = Tokenizer.from_str(cache["definition"])
            cache["tokenizer"].no_truncation()
            cache["tokenizer"].no_padding()
        return cache["tokenizer"]

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        rows = [
            np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN)
            for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.concatenate(rows),
            lengths_to_offsets(np.array([len(row) for row in rows])),
        )

    def _encode_by_words(self, texts: pa.Array) -> RaggedArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cache = self._cache.value
        if "memo" not in cache or cache["memo"].nbytes > MEMO_BYTES:
            cache["memo"] = WordTokenCache()
        ids_by_word = cache["memo"].ids_of(words.dictionary, self._encode_words)
        ids = as_bytes(ids_by_word.take(words.indices))
        offsets = ids.offsets[word_lists.offsets.to_numpy()] // TOKEN.itemsize
        return RaggedArray(ids.values.view(TOKEN), offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as one joined string, which is much faster than one call per word."""
        text = " ".join(words.to_numpy(zero_copy_only=False))
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        first_token_indices = np.searchsorted(
            [start for start, _ in encoded.offsets], word_starts
        )
        return as_binary(RaggedArray(np.array(encoded.ids, TOKEN), first_token_indices))
