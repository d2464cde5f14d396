import random

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, prose, run_sql
from tests.results import assert_same_rows, collect_unordered, collect_by_key
from vacancylake.llm import queries, queries_sql
from vacancylake.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    count_contaminated_words,
)
from vacancylake.session import create_literal_df

# Synthetic benchmark items.
QUESTION, OTHER = prose(1, 14), prose(2, 12)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION), "Blue Whale"),
    (9, " ".join(QUESTION[4:] + OTHER), None),
    (9, " ".join(QUESTION[4:] + OTHER), None),
    (None, "nameless item", ""),
    (11, None, "?!"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_literal_df(
        spark, items, "item_id long, question string, answer string"
    )


def test_contamination_report_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.BENCHMARK_HITS)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir).drop("spans").toArrow(), expected
    )


@pytest.mark.parametrize("automaton_text_bytes", [2**20, 90])
def test_spans_index_original_text_for_any_benchmark_batch_size(
    spark, automaton_text_bytes
):
    reformatted = ",\n ".join(QUESTION[:10]).upper()
    texts = {
        1: f"Déjà 🐋 vu: {reformatted}. A BLUE-whale!",
        2: " ".join(QUESTION + OTHER),
        3: " ".join(QUESTION[:9]) + " blue whales",
        4: " ".join([*prose(3, 100_000), "nameless", "item"]),
        5: None,
        6: "",
    }
    report_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark),
        ["question", "answer"],
        automaton_text_bytes=automaton_text_bytes,
    )
    actual = collect_by_key(
        report_df.withColumn("n_hit", count_contaminated_words("spans")),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    )
    assert {doc_id: row[:3] for doc_id, row in actual.items()} == {
        1: (16, 12, ["10"]),
        2: (26, 26, ["10", "9"]),
        3: (11, 0, []),
        4: (100_002, 2, []),
        5: (0, 0, []),
        6: (0, 0, []),
    }
    assert [texts[1][span.start : span.end] for span in actual[1][3]] == [
        reformatted,
        "BLUE-whale",
    ]
    assert [tuple(span) for span in actual[2][3]] == [(0, 26, 0, len(texts[2]))]


@pytest.mark.parametrize("automaton_text_bytes", [2**20, 90])
def test_preserves_duplicate_rows_for_any_benchmark_batch_size(
    spark, automaton_text_bytes
):
    docs = make_documents_df(
        spark,
        [(1, QUESTION)] * 3
        + [(None, OTHER)] * 2
        + [(None, None)] * 2
        + [(1, "red fox")],
    )
    report_df = find_contamination(
        docs,
        make_benchmark_df(spark),
        ["question", "answer"],
        automaton_text_bytes=automaton_text_bytes,
    )
    assert report_df.columns == ["doc_id", "n_words", "spans", "item_ids"]
    assert collect_unordered(report_df, "doc_id", "n_words", "item_ids") == {
        (1, 14, ("10", "9")): 3,
        (None, 12, ("9",)): 2,
        (None, 0, ()): 2,
        (1, 2, ()): 1,
    }


@pytest.mark.parametrize("window", [4, 7])
def test_hits_match_brute_force_on_repetitive_text(spark, window):
    rng = random.Random(window)
    items = [
        rng.choices("ab", k=rng.randint(window - 1, 2 * window + 2)) for _ in range(5)
    ]
    texts = {doc_id: rng.choices("aabbc", k=rng.randrange(40)) for doc_id in range(400)}
    expected = {}
    for doc_id, words in texts.items():
        hits = [
            (str(item_id), range(offset, offset + len(ngram)))
            for item_id, item in enumerate(items)
            for ngram in (
                item[start : start + window]
                for start in range(max(len(item) - window + 1, 1))
            )
            for offset in range(len(words))
            if words[offset : offset + len(ngram)] == ngram
        ]
        expected[doc_id] = (
            len({index for _, span in hits for index in span}),
            sorted({item_id for item_id, _ in hits}),
        )

    benchmark_df = make_benchmark_df(
        spark, [(item_id, " ".join(item), None) for item_id, item in enumerate(items)]
    )
    report_df = find_contamination(
        make_documents_df(spark, texts), benchmark_df, ["question"], window
    )
    assert (
        collect_by_key(
            report_df, "doc_id", count_contaminated_words("spans"), "item_ids"
        )
        == expected
    )


def test_drops_contaminated_documents_and_preserves_columns(either_spark):
    docs = make_documents_df(
        either_spark,
        [
            (1, "blue whale"),
            (2, "red fox"),
            (2, "red fox"),
            (3, None),
            (None, "blue whale"),
        ],
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(either_spark), ["answer"])
    assert collect_unordered(clean_df, "doc_id", *CONFLICTING_COLUMNS) == {
        (2, *CONFLICTING_COLUMNS): 2,
        (3, *CONFLICTING_COLUMNS): 1,
    }


@pytest.mark.parametrize("automaton_text_bytes", [2**20, 90])
def test_keeps_clean_row_sharing_id_with_contaminated_row(spark, automaton_text_bytes):
    clean_rows = [(1, "red fox"), (None, "blue whales"), (2, "")]
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            (1, QUESTION),
            (None, OTHER),
            (3, [*prose(3, 100_000), "nameless", "item"]),
        ],
    )
    clean_df = drop_contaminated(
        docs,
        make_benchmark_df(spark),
        ["question", "answer"],
        automaton_text_bytes=automaton_text_bytes,
    )
    assert collect_unordered(clean_df, "doc_id", "text") == dict.fromkeys(clean_rows, 1)


def test_drop_contaminated_matches_report_without_shuffle(
    spark_without_broadcasts, sample_dir
):
    docs = queries.read_corpus_table(spark_without_broadcasts, sample_dir)
    benchmark_df = queries.read_corpus_table(
        spark_without_broadcasts, sample_dir, "benchmark"
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
    assert collect_unordered(clean_df, "doc_id") == collect_unordered(
        find_contamination(docs, benchmark_df).filter("size(spans) = 0"), "doc_id"
    )


def test_empty_tables_have_no_contamination(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark), ["question"]
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, {1: "a b"}),
            make_benchmark_df(spark, []),
            ["question"],
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark), ["question"]
        ).count()
        == 0
    )
    assert collect_unordered(
        find_contamination(
            make_documents_df(spark, {1: "a b"}),
            make_benchmark_df(spark, []),
            ["question"],
        )
    ) == {(1, 2, (), ()): 1}
