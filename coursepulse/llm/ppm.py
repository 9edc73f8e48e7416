"""Byte-level prediction by partial matching (PPM) with a static model.

An n-gram is a byte and its preceding context, packed into one big-endian integer. Escapes follow
method C (Moffat, 1990): a context seen n times with d distinct successors escapes with probability
d / (n + d). Those successors are then excluded from the lower-order contexts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coursepulse.llm.arrays import Ragged, find, run_offsets, sliding_windows

MAX_ORDER = 6

_NGRAMS_PER_BATCH = 1 << 20


class _Level(NamedTuple):
    """The contexts and n-grams at one depth of a context tree, with their code lengths."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A PPM model with contexts of up to `order` bytes, built from highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        parent_counts = parent_weights = None
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            offsets = run_offsets(level_ngrams >> 8)
            contexts = level_ngrams[offsets[:-1]] >> 8
            num_successors = np.diff(offsets)
            weights = np.add.reduceat(level_counts, offsets[:-1]) + num_successors
            escape_bits = np.log2(weights / num_successors)
            if self._levels:
                # Exclusion rescales the parent's other bytes uniformly, so add it to the escape.
                parent_level = self._levels[-1]
                excluded_counts = parent_counts[
                    find(parent_level.grams, _last_bytes(level_ngrams, length))[1]
                ]
                parent_idx = find(
                    parent_level.contexts, _last_bytes(contexts, length - 1)
                )[1]
                excluded_prob = (
                    np.add.reduceat(excluded_counts, offsets[:-1])
                    / parent_weights[parent_idx]
                )
                escape_bits += np.log2(1 - excluded_prob)
            ngram_bits = np.log2(np.repeat(weights, num_successors) / level_counts)
            self._levels.append(_Level(level_ngrams, ngram_bits, contexts, escape_bits))
            parent_counts = level_counts
            parent_weights = weights

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the ideal arithmetic code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            found, idx = find(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[idx]
            pending = pending[~found]
            has_context, idx = find(level.contexts, suffixes[~found] >> 8)
            bits[pending[has_context]] += level.escape_bits[idx]
        bits[pending] += np.log2(max(256 - len(self._levels[0].grams), 1))
        return bits


def iter_ngrams(texts: Ragged, order: int) -> Iterator[Ragged]:
    """Yield the n-gram ending at each byte, in bounded batches. Each batch has one row per text."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.values])
    for start in range(0, len(texts.values), _NGRAMS_PER_BATCH):
        count = min(_NGRAMS_PER_BATCH, len(texts.values) - start)
        ngrams = sliding_windows(padded[start : start + count + 7], ">i8")[
            :count
        ].astype(np.int64)
        for depth in range(order):
            pad_idx = texts.offsets[:-1][texts.lengths > depth] + depth - start
            # Pad the context before the start of a text with 0xFF, which never occurs in UTF-8.
            ngrams[pad_idx[(pad_idx >= 0) & (pad_idx < count)]] |= -1 << 8 * (depth + 1)
        yield Ragged(
            _last_bytes(ngrams, order + 1), np.clip(texts.offsets - start, 0, count)
        )


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & (256**num_bytes - 1)
