"""Encode texts segment by segment using a `tokenizers` file.

A *segment* is the text between two boundaries that the tokenizer's pre-tokens never cross,
typically a word with its leading space. Whether a position is a boundary depends only on the two
adjacent bytes, so segments can be encoded independently, cached, and re-encoded after an edit.
"""

import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coursepulse.llm.arrays import Ragged, from_binary

_CACHE_BYTES = 12 << 20
_SEGMENTS_PER_CALL = 256

# Pattern for a typical word segment, and a separator that is its own token between any two of them.
_WORD = r"\A[ \n][a-zA-ZÀ-ÖØ-öø-ÿ]+\z"
_SIGN = "~"

# Every character that a tokenizer may treat as whitespace.
_WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\N{MONGOLIAN VOWEL SEPARATOR}",
]

# Covers every kind of segment boundary, to validate that a tokenizer respects them.
_PROBE_TEXT = (
    "It's 12,5%  of\tthe A.B. café's\n\nprice (net); I'll pay_it: x-y=3!\r\n ok "
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Caching encoder whose token ids match `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._is_border = _build_boundary_table(added_tokens)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if (
            self.encode(from_binary(pa.array([_PROBE_TEXT]))).values.tolist()
            != expected_ids
        ):
            raise ValueError(
                "this tokenizer does not split at white space and punctuation"
            )

    def borders(self, texts: Ragged) -> np.ndarray:
        """Return the segment start offsets in the concatenated texts, plus the final end offset."""
        byte_pairs = texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_boundary[1:-1] = self._is_border[byte_pairs]
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def encode_segments(self, segments: Ragged) -> Ragged:
        """Return the token ids of each segment as unsigned 32-bit integers."""
        dict_encoded = segments.to_binary().view(pa.string()).dictionary_encode()
        unique_segments = dict_encoded.dictionary
        # Building a hash table of this batch's few segments is cheaper than one of the whole cache.
        segment_indices = (
            pc.index_in(self._known, unique_segments).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(segment_indices >= 0)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[segment_indices[cache_hits]] = cache_hits

        is_word = pc.match_substring_regex(unique_segments, _WORD).to_numpy(
            zero_copy_only=False
        )
        word_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_word, ~is_word)
        )
        cache_misses = np.concatenate([word_misses, other_misses])
        cache_indices[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        id_chunks = [self._known_ids]
        for encode_fn, indices in (
            (self._encode_words, word_misses),
            (self._encode_apart, other_misses),
        ):
            texts = (
                unique_segments.take(indices).to_numpy(zero_copy_only=False).tolist()
            )
            starts = range(0, len(texts), _SEGMENTS_PER_CALL)
            id_chunks += [
                encode_fn(texts[start : start + _SEGMENTS_PER_CALL]) for start in starts
            ]
        cache_keys = pa.concat_arrays([self._known, unique_segments.take(cache_misses)])
        ids = pa.concat_arrays(id_chunks)
        if cache_keys.nbytes <= _CACHE_BYTES:
            self._known, self._known_ids = cache_keys, ids
        return from_binary(
            ids.take(cache_indices).take(dict_encoded.indices), np.uint32
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        boundaries = self.borders(texts)
        ids = self.encode_segments(Ragged(texts.values, boundaries))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words as one delimited string, which is much faster than encoding each one."""
        joined = _SIGN.join([*words, ""])
        (encoding,) = self._tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        is_separator = ids == ids[-1]
        return (
            Ragged(ids, np.append(0, np.flatnonzero(is_separator)))
            .where(~is_separator)
            .to_binary()
        )

    def _encode_apart(self, segments: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(segments) + 1))
        return Ragged(np.array(encoding.ids, "<u4"), offsets).to_binary()


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that tasks call to get an encoder.

    Executors do not need access to the file. A worker reuses its copy of the broadcast across
    tasks, which also preserves the encoder's cache.
    """
    definition = Path(path).read_text(encoding="utf-8")
    Encoder(definition)
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _build_boundary_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table marking the byte pairs that always have a pre-token boundary between them.

    A boundary occurs before whitespace that follows non-whitespace, and before punctuation that
    follows a letter or digit, unless the pair is part of an added token.
    """
    table = np.zeros((256, 256), bool)
    table[:, list(b" \t\r\n")] = True
    table[[space.encode()[-1] for space in _WHITESPACE_CHARS]] = False
    alphanumeric = (string.ascii_letters + string.digits).encode()
    table[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
    for token in added_tokens:
        for pair in pairwise(token.encode()):
            table[pair] = False
    return table.ravel()
