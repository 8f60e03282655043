"""Encode texts as token ids using a pretrained tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import astuple, dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from crashlens.llm.arrays import flatten_strings, hash_strings

# Token ids are packed as contiguous little-endian unsigned 32-bit integers.
ID_BYTES = 4
_ID_TYPE = "<u4"

# Size limit of each worker's word cache. Once it is full, uncached words are re-encoded every time.
WORD_CACHE_BYTES = 48 * 2**20
_WORD_SLOTS = 2**23

_PLAIN_WORD = r"\A[ \n]\pL+[[:punct:]]*\z"
_MARKER = " 0"
_WORDS_PER_CALL = 500

# Use larger slices than usual, because each distinct word is looked up once per slice.
ENCODING_SLICE_BYTES = 2**22

Encoding = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class TokenizerSpec:
    """The contents of a tokenizer file, shipped to executors with the job.

    ``word_local`` declares that a word's tokens never depend on the whitespace, comma or full stop
    after it, which is true of standard byte-level and end-of-word BPE. Each distinct word is then
    encoded about once per worker, producing the same ids several times faster.
    """

    library: str
    content: bytes
    word_local: bool = False

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, word_local: bool = False
    ) -> TokenizerSpec:
        """Read a ``.json`` or ``.model`` file from ``directory``, by default ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer file")
        return cls(libraries[path.suffix], path.read_bytes(), word_local)

    def version_digest(self) -> str:
        """Return a digest of the tokenizer file and its library's name and version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()


class Encoder:
    """A tokenizer with special tokens, truncation and padding disabled."""

    def __init__(self, vocabulary: TokenizerSpec):
        self._word_local = vocabulary.word_local
        self._encode = _build_library_encoder(vocabulary)
        self._words = pa.array([""], pa.large_string())
        self._word_ids = pa.array([b""], pa.large_binary())
        self._places = np.zeros(_WORD_SLOTS, np.int32)

    def ids(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts, returning one binary value of packed token ids per text."""
        if not self._word_local:
            return self._encode_each(texts.to_pylist())
        words, offsets = _split_at_word_boundaries(texts)
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, ids), pa.scalar(b"", ids.type)
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Get token ids via the cache. Each bucket holds one word, compared to detect collisions."""
        buckets = (hash_strings(distinct_words) % _WORD_SLOTS).astype(np.int64)
        cache_indices = self._places[buckets]
        is_miss = pc.not_equal(
            self._words.take(cache_indices), distinct_words
        ).to_numpy(zero_copy_only=False)
        new_words = distinct_words.filter(is_miss)
        word_ids = pa.concat_arrays([self._word_ids, self._encode_together(new_words)])
        cache_indices[is_miss] = np.arange(len(self._words), len(word_ids))
        if self._words.nbytes + word_ids.nbytes < WORD_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
            is_free = self._places[buckets] == 0
            self._places[buckets[is_free]] = cache_indices[is_free]
        return word_ids.take(cache_indices)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        packed = (np.array(self._encode(text), _ID_TYPE).tobytes() for text in texts)
        return pa.array(packed, pa.large_binary())

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode like :meth:`_encode_each`, but batch plain words to reduce tokenizer calls."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain).to_pylist()
        parts = [self._encode_each(words.filter(~is_plain).to_pylist())]
        for start in range(0, len(plain_words), _WORDS_PER_CALL):
            parts.append(
                self._encode_marked(plain_words[start : start + _WORDS_PER_CALL])
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _encode_marked(self, words: list[str]) -> pa.Array:
        """Encode marker-delimited words and split on the marker id, or individually if ambiguous."""
        *prefix_ids, marker_id = self._encode(_MARKER)
        ids = np.array(self._encode(_MARKER.join(["", *words, ""])), _ID_TYPE)
        marker_positions = np.flatnonzero(ids == marker_id)
        if prefix_ids or len(marker_positions) != len(words) + 1:
            return self._encode_each(words)
        offsets = pa.py_buffer(
            (marker_positions - np.arange(len(marker_positions))) * ID_BYTES
        )
        data = pa.py_buffer(np.delete(ids, marker_positions))
        return pa.Array.from_buffers(
            pa.large_binary(), len(words), [None, offsets, data]
        )


def broadcast_encoder(spark: SparkSession, vocabulary: TokenizerSpec) -> Encoding:
    """Broadcast the tokenizer and return a function that calls :meth:`Encoder.ids` in tasks.

    Python workers reuse broadcast values across tasks. Storing the encoder in the broadcast value
    means it is built once per worker and retains its word cache.
    """
    broadcast_state = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def encode(texts: pa.Array) -> pa.Array:
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                TokenizerSpec(*worker_state["vocabulary"])
            )
        return worker_state["encoder"].ids(texts)

    return encode


def _build_library_encoder(vocabulary: TokenizerSpec) -> Callable[[str], list[int]]:
    if vocabulary.library == "sentencepiece":
        return sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.content
        ).encode
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode_batch_fast([text], add_special_tokens=False)[
        0
    ].ids


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at unambiguous word boundaries.

    Boundaries fall before a comma or full stop that follows an ASCII letter, and before a space or
    line feed that follows printable ASCII or U+00C0 to U+07FF (UTF-8 lead bytes C3 to DF).
    """
    data, offsets = flatten_strings(texts)
    lead = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_printable = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    after_letter = ((previous | 0x20) >= ord("a")) & ((previous | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = after_printable & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[2:-1] |= after_letter & ((current == ord(",")) | (current == ord(".")))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)
