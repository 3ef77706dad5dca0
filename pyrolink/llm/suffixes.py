"""Suffix arrays of bounded depth, for the texts of one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(keys: np.ndarray, places: np.ndarray, steps: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``places`` by ``keys[place + step]`` for each step in turn.

    Returns the places in order, and whether each suffix differs from the one
    before it in any of those keys.  Each step sorts only suffixes that are
    still tied.
    """
    order = places[np.argsort(keys[places])]
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = keys[order[1:]] != keys[order[:-1]]
    for step in steps[1:]:
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            break
        group, key = np.cumsum(new[:-1])[tied], keys[order[tied] + step]
        by = np.lexsort((key, group))
        order[tied], key = order[tied][by], key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
    return order, new[:-1]
