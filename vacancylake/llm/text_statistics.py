"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np

from vacancylake.llm.texts import split_lowercase_words

_PUNCTUATION = ".,;:'\"()-"

# Each byte class yields one statistic: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "punctuation": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
}
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()],
    float,
)
_NON_LETTER_BYTES = (string.punctuation + string.digits).encode()
_SHORT_WORD_LENGTH = 3

STATISTICS = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "letterless_words",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_phrases",
    "repeated_lines",
)


def text_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` values for a UTF-8 text. Return all zeros if it has no words."""
    words = split_lowercase_words(text)
    if not words:
        return [0.0] * len(STATISTICS)
    alpha_words = text.translate(None, _NON_LETTER_BYTES).split()
    word_lengths = np.fromiter(map(len, alpha_words), np.int64, len(alpha_words))
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    num_trigrams = max(len(words) - 2, 0)
    return [
        *(
            _BYTE_CLASS_MATRIX
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / len(text)
        ),
        math.log1p(len(words)),
        math.log1p(word_lengths.sum() / max(len(alpha_words), 1)),
        math.log1p(len(words) / len(lines)),
        1 - len(alpha_words) / len(words),
        np.count_nonzero(word_lengths <= _SHORT_WORD_LENGTH) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        (num_trigrams - len(set(zip(words, words[1:], words[2:])))) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
