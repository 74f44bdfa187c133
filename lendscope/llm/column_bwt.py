"""Column-wise suffix order of a collection of aligned byte strings.

The strings are read from their last column to the first. Each round inserts one symbol of every
string: the symbols in front of the suffixes, in suffix order, are that column of the collection's
Burrows-Wheeler transform, and sorting by them alone, stably, gives the order of the longer
suffixes. The prefix that two new neighbours share is one symbol more than what their remainders
shared. A round costs time in proportion to the number of strings, not to their length so far.
"""

from __future__ import annotations

import numpy as np


def repeated_windows(codes: np.ndarray, window: int) -> np.ndarray:
    """True at [string, column] where ``window`` symbols begin that another string has there too.

    ``codes`` has a row for each string; 0 marks a column that the string doesn't reach.
    """
    m, width = codes.shape
    found = np.zeros((width, m), bool)
    columns = np.ascontiguousarray(codes.T)
    order, shared = np.arange(m), np.zeros(m + 1, np.int32)  # shared[r]: of the strings at r - 1 and r
    for at in range(width - 1, -1, -1):
        front = columns[at][order]
        turn = np.argsort(front, kind="stable")
        symbol = front[turn]
        same = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] > 0))
        longer = np.zeros(m + 1, np.int32)
        if len(same):
            ranges = np.stack([turn[same] + 1, turn[same + 1] + 1], 1).ravel()
            longer[same + 1] = np.minimum.reduceat(shared, ranges)[::2] + 1
        order, shared = order[turn], longer
        long = shared >= window
        found[at, order[long[:-1] | long[1:]]] = True
    return found.T
