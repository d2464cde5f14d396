import random
from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import prose
from vacancylake.llm import alignment, queries


def find_duplicate_words(texts, width):
    """Return each document's word indices covered by a ``width``-word n-gram seen in a document with a smaller ID."""
    seen, duplicate_indices = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().lower().split()
        ngram_hashes = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        duplicate_indices[doc_id] = {
            start + offset
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for offset in range(width)
        }
        seen.update(ngram_hashes)
    return duplicate_indices


def find_fuzzy_match_words(match_mask):
    """Return the word indices in spans of 50 or more words where every prefix and suffix is at least an 80% match."""
    scores = [0, *accumulate(1 if is_match else -4 for is_match in match_mask)]
    return {
        index
        for start in range(len(scores))
        for end in range(start + 50, len(scores))
        if scores[start] == min(scores[start : end + 1])
        and scores[end] == max(scores[start : end + 1])
        for index in range(start, end)
    }


@pytest.mark.parametrize("seed", range(40))
def test_longest_common_subsequence_is_valid_and_optimal(seed, monkeypatch):
    monkeypatch.setattr(alignment, "_ROWS_HELD", 7)
    rng = random.Random(seed)
    left, right = (rng.choices("abcde", k=rng.randrange(40)) for _ in range(2))
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for column, right_item in enumerate(right):
            row.append(
                prev_row[column] + 1
                if left_item == right_item
                else max(prev_row[column + 1], row[-1])
            )
    pairs = alignment.longest_common_subsequence(left, right)
    assert len(pairs) == row[-1] and all(left[i] == right[j] for i, j in pairs)
    assert all(
        pair[0] < next_pair[0] and pair[1] < next_pair[1]
        for pair, next_pair in zip(pairs, pairs[1:])
    )
