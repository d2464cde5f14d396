"""Longest common subsequence (LCS) of two sequences, such as the lines of two pages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate

# Rows of the dynamic programming (DP) table held in memory at once. The rest are recomputed during backtracking.
_ROWS_HELD = 1024


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return a longest common subsequence as pairs of indices into ``left`` and ``right``, in order."""
    min_len = min(len(left), len(right))
    prefix_len = next(
        (idx for idx in range(min_len) if left[idx] != right[idx]), min_len
    )
    suffix_len = next(
        (k for k in range(min_len - prefix_len) if left[-1 - k] != right[-1 - k]),
        min_len - prefix_len,
    )
    middle = _bit_parallel_lcs(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *((idx, idx) for idx in range(prefix_len)),
        *(
            (prefix_len + left_idx, prefix_len + right_idx)
            for left_idx, right_idx in middle
        ),
        *((len(left) - k, len(right) - k) for k in range(suffix_len, 0, -1)),
    ]


def _bit_parallel_lcs(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Compute LCS index pairs with the bit-vector algorithm (Crochemore et al., 2001).

    Each DP row is encoded as one integer, whose zero bits mark the columns where the LCS length increases.
    """
    columns = defaultdict(list)
    for column, item in enumerate(right):
        columns[item].append(column)
    shared_indices = [idx for idx, item in enumerate(left) if item in columns]
    blocks = [
        shared_indices[start : start + _ROWS_HELD]
        for start in range(0, len(shared_indices), _ROWS_HELD)
    ]
    all_ones = (1 << len(right)) - 1

    def compute_rows(block: list[int], prev_row: int) -> list[int]:
        masks = {
            item: sum(1 << column for column in columns[item])
            for item in {left[idx] for idx in block}
        }

        def step(row: int, idx: int) -> int:
            matched = row & masks[left[idx]]
            return ((row + matched) | (row - matched)) & all_ones

        return list(accumulate(block, step, initial=prev_row))

    checkpoints = accumulate(
        blocks[:-1],
        lambda prev_row, block: compute_rows(block, prev_row)[-1],
        initial=all_ones,
    )
    pairs, width = [], len(right)
    for block, prev_row in reversed(list(zip(blocks, checkpoints))):
        rows = compute_rows(block, prev_row)
        for row_idx in reversed(range(len(block))):
            width = (~rows[row_idx + 1] & ((1 << width) - 1)).bit_length()
            if width and rows[row_idx] >> (width - 1) & 1:
                width -= 1
                pairs.append((block[row_idx], width))
    return pairs[::-1]
