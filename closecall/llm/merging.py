"""Byte-pair merging with a heap over a linked list, in O(n log n) for n symbols."""

from collections.abc import Callable
from heapq import heapify, heappop, heappush


def merge_pairs[S: (str, bytes)](
    symbols: S, get_rank: Callable[[S], int | None]
) -> tuple[int, list[int]]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no ranked pair remains.

    Returns the number of merges and the list of next pointers: the token that starts at ``i`` ends at
    ``next_index[i]``, where the next token starts.
    """
    size = len(symbols)
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(symbols[i : i + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, end = heappop(heap)
        right = next_index[left]
        if right < 0 or next_index[right] != end:
            continue  # Stale heap entry: an earlier merge consumed one half of this pair.
        next_index[left], next_index[right] = end, -1
        n_merges += 1
        if left and (rank := get_rank(symbols[prev_index[left] : end])) is not None:
            heappush(heap, (rank, prev_index[left], end))
        if end < size:
            prev_index[end] = left
            if (rank := get_rank(symbols[left : next_index[end]])) is not None:
                heappush(heap, (rank, left, next_index[end]))
    return n_merges, next_index
