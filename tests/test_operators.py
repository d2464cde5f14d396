"""Tests comparing generic operators with brute-force results on skewed random data (a third of rows share one key)."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.results import collect_unordered, collect_by_key, collect_ordered
from tests.rows import timestamp_at
from vacancylake.operators import graph
from vacancylake.operators.days import fill_missing_dates
from vacancylake.operators.itemsets import find_frequent_itemsets
from vacancylake.operators.joins import fetch_by_id, lookup
from vacancylake.operators.ordered import sessionize, with_previous_row
from vacancylake.operators.quantiles import exact_quantiles
from vacancylake.operators.similarity import (
    find_top_matches,
    find_minhash_candidates,
    join_within_one_edit,
)
from vacancylake.operators.staging import collect_bounded, materialize_with_metrics
from vacancylake.session import create_literal_df

FACTS_SCHEMA = "id bigint, key string, time timestamp_ntz, value bigint"
EDGES_SCHEMA = "node string, other string, weight bigint"


def make_skewed_facts(row_count=900):
    rng = Random(3)
    return [
        (
            row_id,
            "hot" if rng.random() < 1 / 3 else rng.choice([None, *map(str, range(80))]),
            timestamp_at(rng.randint(0, 400)),
            rng.choice([rng.randint(-(2**31), 2**31 - 1), rng.randint(0, 5)]),
        )
        for row_id in range(row_count)
    ]


def group_in_time_order(facts):
    groups = defaultdict(list)
    for fact in sorted(facts, key=lambda fact: (fact[2], fact[0])):
        groups[fact[1]].append(fact)
    return groups


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark_without_broadcasts, how):
    facts_df = create_literal_df(
        spark_without_broadcasts, make_skewed_facts(), FACTS_SCHEMA
    )
    labels = [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4), (None, 5)]
    dimension_df = create_literal_df(
        spark_without_broadcasts, labels, "key string, label int"
    )
    assert collect_unordered(
        lookup(facts_df, dimension_df, ["key"], ["id"], how)
    ) == collect_unordered(facts_df.join(dimension_df, "key", how))


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    facts_df = create_literal_df(session, make_skewed_facts(), FACTS_SCHEMA)
    joined_df = lookup(facts_df, facts_df.select("key").distinct(), ["key"], ["id"])
    assert max(collect_unordered(joined_df, F.spark_partition_id()).values()) < 900 / 6


def test_broadcast_requires_measured_size_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert materialize_with_metrics(
        session.range(10).select(F.lit("short").alias("text"))
    ).fits_broadcast
    long_texts = materialize_with_metrics(
        session.range(10).withColumn("text", F.lit("long" * 1_000))
    )
    assert not long_texts.fits_broadcast
    assert long_texts.only("id").fits_broadcast
    assert not materialize_with_metrics(
        session.range(10).select(F.array_repeat("id", 1_000).alias("list"))
    ).fits_broadcast


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_rows_are_fetched_by_id(either_spark):
    source_df = either_spark.range(100)
    assert collect_unordered(
        fetch_by_id(source_df, either_spark.range(90, 120, 4))
    ) == Counter([90, 94, 98])
    assert fetch_by_id(source_df, either_spark.range(0)).isEmpty()


def test_previous_rows_are_found_across_partitions(spark):
    facts = make_skewed_facts()
    expected = {}
    for group in group_in_time_order(facts).values():
        expected |= {group[0][0]: None} | {
            fact[0]: previous[0] for previous, fact in pairwise(group)
        }
    lagged_df = with_previous_row(
        create_literal_df(spark, facts, FACTS_SCHEMA), ["key"], ["time", "id"], ["id"]
    )
    assert (
        collect_by_key(lagged_df, "id", F.col("previous.id").alias("before"))
        == expected
    )


@pytest.mark.parametrize("gap", [2, 500])
def test_sessionize_merges_sessions_across_partitions(spark, gap):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_session.conf.set("spark.sql.shuffle.partitions", "24")
    facts, expected = make_skewed_facts(), {}
    for group in group_in_time_order(facts).values():
        sessions = [[group[0][0]]]
        for previous, fact in pairwise(group):
            if fact[2] - previous[2] > timedelta(days=gap):
                sessions.append([])
            sessions[-1].append(fact[0])
        for row_ids in sessions:
            expected |= {
                row_id: (row_ids[0], position, len(row_ids))
                for position, row_id in enumerate(row_ids, start=1)
            }
    sessions_df = sessionize(
        create_literal_df(spark_session, facts, FACTS_SCHEMA),
        ["key"],
        "time",
        timedelta(days=gap),
    )
    assert (
        collect_by_key(sessions_df, "id", "chain_id", "chain_position", "chain_size")
        == expected
    )


def test_exact_quantiles_match_numpy_linear_interpolation(spark):
    facts = [*make_skewed_facts(), (-1, "alone", timestamp_at(), 7)]
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "high": 1.0}
    quantiles_df = exact_quantiles(
        create_literal_df(spark, facts, FACTS_SCHEMA), ["key"], "value", probabilities
    )
    assert collect_by_key(quantiles_df, "key", "count", *probabilities) == {
        key: (
            len(group),
            *np.quantile([fact[3] for fact in group], list(probabilities.values())),
        )
        for key, group in group_in_time_order(facts).items()
    }


def test_missing_dates_are_filled_with_zero(spark):
    daily_df = create_literal_df(
        spark, [(date(2024, 3, 1), 5), (date(2024, 2, 27), 2)], "date date, jobs bigint"
    )
    assert collect_ordered(fill_missing_dates(daily_df).orderBy("date"), "jobs") == [
        2,
        0,
        0,
        5,
    ]


def test_connected_components_handle_path_star_and_cycle_graphs(either_spark):
    nodes = [f"{i:03d}" for i in range(150)]
    Random(4).shuffle(nodes)
    path = nodes[:90]
    star = nodes[90:140]
    cycle = nodes[140:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ] * 2
    components_df = graph.connected_components(
        create_literal_df(either_spark, edges, "node string, other string")
    )
    assert collect_by_key(components_df, "node", "component") == {
        node: min(component) for component in (path, star, cycle) for node in component
    }


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng = Random(5)
    weights = {
        pair: rng.randint(1, 50)
        for pair in combinations(range(12), 2)
        if rng.random() < 0.5
    }
    weights |= {(0, leaf): 1 for leaf in range(12, 30)} | {
        (30, 31): 2,
        (31, 32): 900,
        (30, 32): 5,
    }
    adjacency = np.zeros((33, 33))
    for (node, neighbour), weight in weights.items():
        adjacency[node, neighbour] = adjacency[neighbour, node] = weight
    expected_scores = np.linalg.solve(
        np.eye(33) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(33, 0.15 / 33)
    )

    edges = [
        (str(node), str(neighbour), weight)
        for (node, neighbour), weight in weights.items()
    ]
    assert collect_by_key(
        graph.page_rank(create_literal_df(spark, edges, EDGES_SCHEMA)),
        "node",
        "neighbours",
        "score",
    ) == {
        str(node): (
            np.count_nonzero(adjacency[node]),
            pytest.approx(expected_scores[node], rel=0.001),
        )
        for node in range(33)
    }


def test_page_rank_converges_quickly_on_star_graph(spark, monkeypatch):
    lookup_calls = []
    monkeypatch.setattr(
        graph, "lookup", lambda *args: lookup_calls.append(1) or lookup(*args)
    )
    star_df = create_literal_df(
        spark, [("hub", str(leaf), 1) for leaf in range(50)], EDGES_SCHEMA
    )
    hub_score = 0.15 / 51 * (1 + 0.85 * 50) / (1 - 0.85**2)
    expected_scores = {
        "hub": hub_score,
        **{str(leaf): (1 - hub_score) / 50 for leaf in range(50)},
    }
    assert collect_by_key(graph.page_rank(star_df), "node", "score") == pytest.approx(
        expected_scores, rel=0.001
    )
    assert len(lookup_calls) <= 24


def test_communities_separate_cliques_joined_by_low_weight_edge(either_spark):
    cliques = ["abcd", "efgh", "ij"]
    edges = [(*pair, 10) for clique in cliques for pair in combinations(clique, 2)] + [
        ("d", "e", 1)
    ]
    members = defaultdict(str)
    for node, label in sorted(
        collect_ordered(
            graph.communities(create_literal_df(either_spark, edges, EDGES_SCHEMA))
        )
    ):
        members[label] += node
    assert sorted(members.values()) == cliques


def test_graph_algorithms_return_no_rows_for_empty_graph(spark):
    for algorithm in (graph.connected_components, graph.page_rank, graph.communities):
        assert algorithm(create_literal_df(spark, [], EDGES_SCHEMA)).isEmpty()


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(6)
    baskets = [
        (sorted(rng.sample("abcdefghij", rng.randint(0, 6))), rng.randint(1, 3))
        for _ in range(150)
    ]
    support_counts = Counter()
    for items, frequency in baskets:
        for size in range(1, len(items) + 1):
            support_counts.update(dict.fromkeys(combinations(items, size), frequency))
    itemsets_df = find_frequent_itemsets(
        create_literal_df(spark, baskets, "items array<string>, copies bigint"),
        min_count=12,
    )
    assert collect_unordered(itemsets_df) == Counter(
        pair for pair in support_counts.items() if pair[1] >= 12
    )


def test_edit_distance_join_matches_brute_force(spark):
    texts = [
        "".join(chars) for size in range(5) for chars in product("aé🚀", repeat=size)
    ]

    def is_within_one_edit(a, b):
        positions = range(max(len(a), len(b)) + 1)
        return any(
            a[:i] == b[:i] and a[i + x :] == b[i + y :]
            for i in positions
            for x, y in [(1, 1), (0, 1), (1, 0)]
        )

    left_df, right_df = (
        create_literal_df(spark, zip(texts), f"{name} string") for name in ("a", "b")
    )
    expected = Counter(
        (a, b, int(a != b)) for a in texts for b in texts if is_within_one_edit(a, b)
    )
    assert (
        collect_unordered(join_within_one_edit(left_df, right_df, "a", "b")) == expected
    )


@pytest.mark.parametrize(
    ("threshold", "max_enumerated"), [(0.5, 12), (0.7, 11), (0.5, 4), (0.7, 6)]
)
def test_top_matches_are_exact_for_small_sets_and_approximate_for_large_sets(
    spark, threshold, max_enumerated
):
    rng = Random(7)
    samples = (rng.sample("abcdefghijkl", rng.randint(1, 11)) for _ in range(240))
    sets = [set(rng.choice(["abc", items, items])) for items in samples]
    sources, targets = range(150), range(150, 240)

    def jaccard_similarity(source, target):
        return len(sets[source] & sets[target]) / len(sets[source] | sets[target])

    rows = [
        (set_id, set_id in targets, sorted(items)) for set_id, items in enumerate(sets)
    ]
    sets_df = create_literal_df(
        spark, rows, "id bigint, is_target boolean, items array<string>"
    )
    matches = defaultdict(list)
    for source, rank, target, score in sorted(
        collect_ordered(find_top_matches(sets_df, 3, threshold, max_enumerated))
    ):
        assert target in targets and target not in matches[source]
        assert (rank, score) == (
            len(matches[source]) + 1,
            jaccard_similarity(source, target),
        )
        matches[source].append(target)
    actual_total = expected_total = 0
    for source in sources:
        scores = sorted(
            (jaccard_similarity(source, target) for target in targets), reverse=True
        )
        expected_scores = [score for score in scores[:3] if score >= threshold]
        actual_scores = [
            jaccard_similarity(source, target) for target in matches[source]
        ]
        assert actual_scores == expected_scores or max_enumerated < 11
        actual_total = actual_total + sum(actual_scores)
        expected_total = expected_total + sum(expected_scores)
    assert actual_total >= 0.99 * expected_total


def test_top_match_for_large_set_is_found_in_skewed_bucket(spark):
    common_skills = [f"skill {i:02}" for i in range(20)]
    near_duplicates = [
        (set_id, True, [*common_skills, f"tool {set_id}"]) for set_id in range(2, 3_000)
    ]
    rows = [(0, False, common_skills), (1, True, common_skills), *near_duplicates]
    sets_df = create_literal_df(
        spark, rows, "id bigint, is_target boolean, items array<string>"
    )
    assert collect_ordered(find_top_matches(sets_df, 1, 0.5)) == [(0, 1, 1, 1.0)]


def test_minhash_candidate_count_scales_near_linearly(spark):
    rng = Random(1)
    skills = [f"skill {i}" for i in range(90)]

    def count_candidates(row_count):
        rows = [
            (set_id, set_id % 2 == 0, sorted(rng.sample(skills, 16)), 16)
            for set_id in range(row_count)
        ]
        sets_df = create_literal_df(
            spark, rows, "id bigint, is_target boolean, items array<string>, size int"
        )
        return find_minhash_candidates(sets_df, 5, 0.5, 12).count()

    assert count_candidates(4_000) < 2.6 * count_candidates(2_000)
