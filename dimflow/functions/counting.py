"""Counting points in ranges without looking at pairs."""

from __future__ import annotations

import numpy as np


def points_in_ranges(x, y, first, last, below) -> tuple[np.ndarray, np.ndarray]:
    """For each range, the points with ``first <= x <= last``, and those of them with ``y < below``.

    ``x`` and ``y`` describe the points, the other arrays the ranges. The points
    are sorted by ``y``, then split by one binary digit of their place in ``x``
    after the other, while each range follows the part that it needs. So the time
    is n log n, however many points a range holds.
    """
    order = np.argsort(x, kind="stable")
    start, stop = np.searchsorted(x[order], first, "left"), np.searchsorted(x[order], last, "right")
    place = np.empty(len(x), np.int64)
    place[order] = np.arange(len(x))
    by_y = np.argsort(y, kind="stable")
    place = place[by_y]
    bound = np.concatenate([start, stop])
    end = np.tile(np.searchsorted(y[by_y], below, "left"), 2)
    begin, found = np.zeros_like(end), np.zeros_like(end)
    for digit in reversed(range(len(x).bit_length())):
        zero = (place >> digit) & 1 == 0
        zeros = np.concatenate([[0], np.cumsum(zero)])
        low_begin, low_end = zeros[begin], zeros[end]
        high = (bound >> digit) & 1 == 1
        found += np.where(high, low_end - low_begin, 0)
        begin = np.where(high, zeros[-1] + begin - low_begin, low_begin)
        end = np.where(high, zeros[-1] + end - low_end, low_end)
        place = np.concatenate([place[zero], place[~zero]])
    return stop - start, found[len(start):] - found[: len(start)]
