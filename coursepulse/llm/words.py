"""Vectorized tokenization of texts into 64-bit hashes of words and word n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursepulse.llm.arrays import (
    Ragged,
    combine_hashes,
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_windows,
)

_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace and hash the tokens, lowercasing ASCII letters only."""
    return _hashes(_split_words(from_binary(pc.ascii_lower(texts)), _NOT_SPACE))


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Split each text into lowercased runs of Unicode letters and digits and hash them."""
    return _hashes(_split_alphanumeric(texts))


def tokenize_with_stems(texts: pa.Array, stem_bytes: Sequence[int]) -> Ragged:
    """Hash each alphanumeric word and, if long enough, its prefixes of `stem_bytes` (at most 8)."""
    spans = _split_alphanumeric(texts)
    word_hashes = _hashes(spans)
    prefixes = sliding_windows(spans.texts.values, "<u8")[spans.starts]
    terms = np.column_stack(
        [word_hashes.values, *[mix64(prefixes & _PREFIX_MASKS[n]) for n in stem_bytes]]
    )
    is_valid = spans.lengths[:, None] >= [0, *stem_bytes]
    return Ragged(terms.ravel(), word_hashes.offsets * terms.shape[1]).where(
        is_valid.ravel()
    )


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's sorted, distinct `width`-word shingles. Fewer words form one shingle."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        positions = starts + offset
        hashes = combine_hashes(
            hashes, words.values.take(positions, mode="clip") * (positions < ends)
        )

    shingles = Ragged(mix64(hashes), lengths_to_offsets(counts))
    for i in range(len(counts)):
        shingles.row(i).sort()
    is_first = np.zeros(len(hashes) + 1, bool)
    is_first[run_offsets(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


class _WordSpans(NamedTuple):
    texts: Ragged
    starts: np.ndarray
    lengths: np.ndarray


def _split_alphanumeric(texts: pa.Array) -> _WordSpans:
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return _split_words(from_binary(pc.utf8_lower(cleaned)), _IS_WORD_BYTE)


def _split_words(texts: Ragged, is_word_byte: np.ndarray) -> _WordSpans:
    in_word = is_word_byte[texts.values]
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return _WordSpans(
        texts, starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    )


def _hashes(spans: _WordSpans) -> Ragged:
    """Hash each word in 8-byte chunks, so that the cost is proportional to its length."""
    texts, starts, lengths = spans
    windows = sliding_windows(texts.values, "<u8")
    hashes = mix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    counts = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    tail_chunks = windows[starts[word_indices] + byte_offsets]
    tail_chunks &= _PREFIX_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    np.add.at(hashes, word_indices, mix64(tail_chunks ^ mix64(byte_offsets)))
    return Ragged(
        mix64(hashes + lengths.astype(np.uint64)),
        np.searchsorted(starts, texts.offsets),
    )
