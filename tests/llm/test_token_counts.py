import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, prose
from tests.results import collect_unordered, collect_by_key
from vacancylake.llm import queries
from vacancylake.llm.token_counts import (
    allocate_tokens,
    count_tokens,
    fields,
    load_tokenizer,
    tokens_by_section,
)
from vacancylake.session import create_literal_df


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that computes reference token spans using a Hugging Face tokenizer with the same vocabulary."""
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets


@pytest.mark.parametrize(
    "text", ["", "Plain words,  spaced\n\n out ", "naïve 🐋 日本語", "<|endoftext|>"]
)
def test_spans_match_reference_tokenizer(tokenizer, offsets, text):
    assert list(zip(*tokenizer.spans(text))) == offsets(text)


def test_sample_counts_match_per_token_allocation(spark, sample_dir, offsets):
    texts = collect_by_key(
        queries.read_corpus_table(spark, sample_dir), "doc_id", "text"
    )
    counts = collect_by_key(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "sections"
    )
    assert counts.keys() == texts.keys()
    assert all(
        total == sum(section.tokens for section in sections)
        for total, sections in counts.values()
    )
    for doc_id in sorted(texts)[:60]:
        sections = [tuple(section) for section in counts[doc_id][1]]
        expected = [0] * len(sections)
        for start, end in offsets(texts[doc_id]):
            overlaps = [
                min(end, section_end) - max(start, section_start)
                for _, section_start, section_end, _ in sections
            ]
            expected[overlaps.index(max(overlaps))] += 1
        assert [section[3] for section in sections] == expected


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", [2, 0, 1, 0]),
        ("largest", [1, 0, 2, 0]),
        ("proportional", [1.25, 0, 1.25, 0.5]),
    ],
)
def test_allocates_boundary_crossing_tokens_by_rule(rule, expected):
    counts, num_crossing = allocate_tokens(
        np.array([0, 2, 6]), np.array([2, 6, 8]), np.array([0, 3, 3, 7, 8]), rule
    )
    assert (counts.tolist(), num_crossing) == (expected, 2)


def test_fields_are_encoded_as_one_document(spark, tokenizer):
    records = [("a", "Hello", "world"), ("a", None, "world")]
    docs = create_literal_df(spark, records, "name string, title string, body string")
    counts_df = count_tokens(docs, tokenizer, fields("title", "body", separator=" "))
    assert collect_unordered(counts_df, "n_tokens", "n_crossing") == {
        (2, 1): 1,
        (1, 1): 1,
    }
    assert collect_unordered(tokens_by_section(counts_df, "name")) == {
        ("a", "title", 7, 1): 1,
        ("a", "body", 10, 2): 1,
    }


def test_counts_tokens_in_edge_case_rows(spark, tokenizer, offsets):
    long_text = " ".join(prose(1, 50_000))
    docs = make_documents_df(
        spark,
        [(1, None), (2, ""), (3, long_text), (None, "\n\nword"), (None, "\n\nword")],
    )
    counts_df = count_tokens(
        docs.withColumnRenamed(CONFLICTING_COLUMNS[0], "sections"), tokenizer
    )
    assert collect_unordered(counts_df, "doc_id", "n_tokens") == {
        (1, 0): 1,
        (2, 0): 1,
        (3, len(offsets(long_text))): 1,
        (None, 3): 2,
    }
    assert count_tokens(make_documents_df(spark, []), tokenizer).count() == 0


@pytest.mark.parametrize(
    "text", [" " * 1_500_000 + "a", "a" * 1_500_000], ids=["spaces", "one word"]
)
def test_encodes_long_runs_of_repeated_characters(tokenizer, text):
    starts, ends = tokenizer.spans(text)
    assert starts[0] == 0 and ends[-1] == len(text) and (starts[1:] == ends[:-1]).all()
