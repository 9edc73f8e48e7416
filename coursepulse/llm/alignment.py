"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span `[start, end)` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, using memory linear in the passage length."""
    score, query_end, end = _find_best_cell(query, passage)
    # Align backwards from the end to find the start without storing the full scoring matrix.
    _, _, length = _find_best_cell(
        query[:query_end][::-1], passage[:end][::-1][: 3 * query_end]
    )
    return Alignment(score, end - length, end)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first maximum in the scoring matrix."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    scores = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for row, word in enumerate(query, 1):
        diagonal_scores = scores[:-1] + np.where(passage == word, MATCH, MISMATCH)
        scores[1:] = np.maximum(np.maximum(diagonal_scores, scores[1:] + GAP), 0)
        # Vectorize the left-to-right gap recurrence with a cumulative maximum.
        scores = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = int(scores[column]), row, column
    return best
