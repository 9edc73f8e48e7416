"""Suffix array construction for one batch of bytes, by two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np

from coursepulse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_windows,
)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` bytes.

    Only S-type suffixes (those smaller than their successor, about half) are sorted directly. They
    fill the tail of each first-byte bucket. The order of the L-type suffixes is induced: each is
    greater than its successor, so an ascending scan of the buckets reaches the successor first and
    places the suffix in the next free slot of its own bucket.
    """
    suffix_array = np.empty(len(text), np.int64)
    if len(text) == 0:
        return suffix_array
    is_s_type = _s_type_mask(text)
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(sliding_windows(text, f"S{depth}")[s_suffixes], kind="stable")
    ]

    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    s_offsets = bucket_offsets[1:] - s_counts
    suffix_array[concat_ranges(s_offsets, s_counts)] = s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    def induce_from(successors: np.ndarray) -> None:
        starts = successors[successors > 0] - 1
        starts = starts[~is_s_type[starts]]
        counts = np.bincount(text[starts], minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = starts[
            np.argsort(text[starts], kind="stable")
        ]
        bucket_heads[:] += counts

    induce_from(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # Runs of this byte append to the bucket while it is being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            induce_from(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_from(suffix_array[s_offsets[byte] : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with the previous entry, up to `depth`."""
    prefixes = (
        sliding_windows(text, f"S{depth}")[suffix_array]
        .view(np.uint8)
        .reshape(len(suffix_array), depth)
    )
    is_mismatch = np.ones((len(suffix_array), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=is_mismatch[1:, :depth])
    shorter_length = len(text) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    return np.minimum(is_mismatch.argmax(axis=1), shorter_length)


def assign_substring_ids(text: np.ndarray, length: int) -> np.ndarray:
    """Assign each position an id, shared exactly where the same `length`-byte substring starts."""
    suffix_array = build_suffix_array(text, length)
    substring_ids = np.empty(len(text), np.int64)
    substring_ids[suffix_array] = (
        np.cumsum(build_lcp_array(text, suffix_array, length) < length) - 1
    )
    return substring_ids


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes.

    A run of equal bytes is classified by the byte that follows it. The end of the text sorts first.
    """
    runs = run_offsets(text)
    run_bytes = text[runs[:-1]]
    return np.repeat(np.append(run_bytes[:-1] < run_bytes[1:], False), np.diff(runs))
