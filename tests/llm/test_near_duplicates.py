import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    components_by_brute_force,
    make_documents_df,
    replace_every_nth_word,
    jaccard,
    prose,
    run_sql,
)
from tests.results import assert_same_rows, collect_unordered, collect_by_key
from vacancylake.llm import queries, queries_sql
from vacancylake.llm.near_duplicates import (
    SimilarityConfig,
    TensoredBands,
    drop_near_duplicates,
    near_duplicate_groups,
)
from vacancylake.llm.prefix_pairs import find_cross_component_candidates
from vacancylake.session import create_literal_df

TOKEN_SETS_SCHEMA = "node long, component long, tokens array<long>"


def test_near_duplicate_report_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicates(spark, sample_dir).toArrow(), expected)


def test_groups_match_brute_force_on_clusters_chains_and_edge_cases(
    spark_without_broadcasts,
):
    rng = random.Random(1)
    original = prose(1, 120)
    chain_words = prose(2, 400)
    long_text = prose(3, 30_000)
    cluster = [
        [rng.choice("abc") if rng.random() < edit_rate else word for word in original]
        for edit_rate in [0.02, 0.05, 0.08, 0.12] * 40
    ]
    outlier_near_duplicates = [
        replace_every_nth_word(text, 200, seed)
        for seed, text in enumerate(cluster[3:40:4])
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    threshold_cases = ["p q r s t", "P q\tr\n s t u", "p q r s v w"]
    edge_cases = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        long_text,
        replace_every_nth_word(long_text, 50),
        original,
        original,
    ]
    texts = cluster + outlier_near_duplicates + chain + threshold_cases + edge_cases
    rng.shuffle(texts)
    texts_by_id = {(index - 100) * 10**12: text for index, text in enumerate(texts)}

    rows = [*texts_by_id.items(), (0, texts_by_id[0]), (None, original)]
    groups_df = near_duplicate_groups(
        make_documents_df(spark_without_broadcasts, rows),
        SimilarityConfig(shingle_words=2),
    )

    expected_components = components_by_brute_force(texts_by_id, 2)
    expected_rows = {
        (doc_id, label, doc_id == label): 1 + (doc_id == 0)
        for doc_id, label in expected_components.items()
    }
    assert collect_unordered(groups_df, "doc_id", "component_id", "kept") == {
        **expected_rows,
        (None, None, True): 1,
    }


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    docs = make_documents_df(
        spark,
        {
            1: replace_every_nth_word(text, 150),
            2: text,
            3: text,
            4: replace_every_nth_word(text, 10),
            5: None,
            6: None,
        },
    )
    assert collect_by_key(
        drop_near_duplicates(docs), "doc_id", *CONFLICTING_COLUMNS
    ) == dict.fromkeys([1, 4, 5, 6], CONFLICTING_COLUMNS)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_tensored_lsh_uses_few_minhashes_with_low_false_negative_rate():
    bands = TensoredBands()
    assert bands.half_keys**2 < 2.1 * bands.tables
    assert bands.miss_rate(0.8) < 2e-6 and bands.miss_rate(0.2) > 0.99
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)


def test_prefix_filter_keeps_all_similar_cross_component_pairs(spark):
    rng = random.Random(2)
    token_sets = [
        (node, node % 7, rng.sample(range(14), rng.randint(1, 12)))
        for node in range(120)
    ]
    candidates = find_cross_component_candidates(
        create_literal_df(spark, token_sets, TOKEN_SETS_SCHEMA), 80
    ).collect()
    similar_pairs = {
        (left[0], right[0])
        for left, right in combinations(token_sets, 2)
        if left[1] != right[1] and jaccard(set(left[2]), set(right[2])) >= 0.8
    }
    assert similar_pairs and similar_pairs <= {
        tuple(sorted((pair.node, pair.other))) for pair in candidates
    }
    assert all(pair.component != pair.other_component for pair in candidates)


def test_outliers_are_not_paired_with_members_of_large_group(spark):
    members = [
        (node, 0, [*range(98), -2 * node - 1, -2 * node - 2]) for node in range(300)
    ]
    outliers = [
        (node, node, [*range(85), *range(100 * node, 100 * node + 15)])
        for node in range(300, 400)
    ]
    assert (
        find_cross_component_candidates(
            create_literal_df(spark, members + outliers, TOKEN_SETS_SCHEMA), 80
        ).count()
        == 0
    )
