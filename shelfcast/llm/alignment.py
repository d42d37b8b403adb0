"""Banded local alignment (Smith and Waterman, 1981) of a template against a text."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def banded_align(
    template: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best alignment score and the (template, text) positions of that alignment's matching symbols.

    Only cells with ``min_offset <= text position - template position <= max_offset`` are computed, so the cost
    is the template length times the band width, regardless of text length.
    """
    text_positions = np.arange(len(template))[:, None] + np.arange(
        min_offset, max_offset + 1
    )
    is_match = (
        (text.take(text_positions, mode="clip") == template[:, None])
        & (text_positions >= 0)
        & (text_positions < len(text))
    )
    match_scores = np.where(is_match, MATCH, MISMATCH)
    gap_penalties = GAP * np.arange(max_offset - min_offset + 1)
    scores = np.zeros((len(template) + 1, max_offset - min_offset + 2), np.int64)
    for prev_row, current_row, row_match_scores in zip(
        scores, scores[1:], match_scores
    ):
        candidate_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + GAP), 0
        )
        current_row[:-1] = (
            np.maximum.accumulate(candidate_scores - gap_penalties) + gap_penalties
        )

    row, column = map(int, np.unravel_index(scores.argmax(), scores.shape))
    best_score = int(scores[row, column])
    matched_pairs = []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                matched_pairs.append((row, row + min_offset + column))
        elif scores[row, column] == scores[row - 1, column + 1] + GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return best_score, matched_pairs[::-1]
