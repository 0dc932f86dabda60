"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _Segment(NamedTuple):
    start: int
    stop: int
    # Cumulative score before and after the segment.
    low: float
    high: float
    # Index of the nearest earlier segment with a smaller ``low``, or -1 if there is none.
    lower: int


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return the start, stop and score of every maximal scoring segment.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side
    of it. Each has a positive score, strictly greater than that of any proper subsegment.
    """
    segments: list[_Segment] = []
    high = 0.0
    for position, score in enumerate(scores):
        start, low, high = position, high, high + score
        if score <= 0:
            continue
        lower_idx = len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx].low >= low:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].high >= high:
                break
            predecessor = segments[lower_idx]
            del segments[lower_idx:]
            start = predecessor.start
            low = predecessor.low
            lower_idx = predecessor.lower
        segments.append(_Segment(start, position + 1, low, high, lower_idx))
    return [
        (segment.start, segment.stop, segment.high - segment.low)
        for segment in segments
    ]
