"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import combinations
from pathlib import Path

import duckdb

from vacancylake.session import create_literal_df

# Extra columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "node",
    "row",
    "rank",
    "size",
    "block",
    "bits",
    "digest",
    "pattern",
    "score",
    "position",
    "slice",
    "words",
)


def prose(seed, num_words):
    """Generate a list of random words. Different seeds produce non-overlapping word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstuy", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def replace_every_nth_word(words, n, seed=0, start=0):
    """Return a copy of ``words`` with every ``n``-th word replaced, beginning at index ``start``."""
    return [
        f"edit{seed}x{index}" if index % n == start else word
        for index, word in enumerate(words)
    ]


def make_documents_df(spark, texts):
    """Build a documents DataFrame that includes ``CONFLICTING_COLUMNS``.

    ``texts`` is a dict or an iterable of ``(doc_id, text)`` pairs. Each text may be a string or a list of words.
    """
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (
            doc_id,
            " ".join(text) if isinstance(text, list) else text,
            *CONFLICTING_COLUMNS,
        )
        for doc_id, text in pairs
    ]
    return create_literal_df(
        spark,
        rows,
        "doc_id long, text string, "
        + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS),
    )


def shingle_set(text, width):
    words = (
        (" ".join(text) if isinstance(text, list) else text or "")
        .encode()
        .lower()
        .split()
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def components_by_brute_force(texts, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return components


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "labels", "pages"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()
