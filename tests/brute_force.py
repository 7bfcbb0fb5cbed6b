"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Callable, Iterable


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance in code points."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current_row = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous_row[j] + (left_char != right_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def closest_spelling(
    text: str,
    candidates: Iterable[str],
    max_edits: int,
    normalize: Callable[[str], str] = str,
) -> tuple[str | None, int | None]:
    """Return the closest candidate within ``max_edits`` and its distance, or ``(None, None)``."""
    query = normalize(text)
    distances = (
        (edit_distance(query, normalize(candidate)), candidate)
        for candidate in candidates
        if abs(len(normalize(candidate)) - len(query)) <= max_edits
    )
    distance, suggestion = min(distances, default=(max_edits + 1, None))
    return (suggestion, distance) if distance <= max_edits else (None, None)
