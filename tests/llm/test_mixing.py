import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, make_documents_df, prose, run_sql
from tests.results import assert_same_rows, collect_unordered
from vacancylake.llm import queries, queries_sql
from vacancylake.llm.flow import min_cost_max_flow
from vacancylake.llm.mixing import SourcePool, capped_targets


def test_standard_mix_is_within_one_document_of_each_target(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(
        mix.select(["doc_id", "size", "source_size"]),
        run_sql(sample_dir, queries_sql.SOURCE_SIZES),
    )
    by_source = defaultdict(list)
    for row in mix.to_pylist():
        assert (
            row["taken"] in (0, row["size"], 2 * row["size"])
            and row["target"] <= 2 * row["source_size"]
        )
        by_source[row["source"]].append(row)
    assert sum(rows[0]["target"] for rows in by_source.values()) == pytest.approx(
        1.5 * sum(mix["size"].to_pylist())
    )
    for rows in by_source.values():
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= max(row["size"] for row in rows) / 2 + 1
        )


def test_redistributes_excess_until_no_target_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 150, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        None: 0,
    }
    assert capped_targets(sizes, {"b": 1, "c": 3}, 100, 2) == {
        "a": 0,
        "b": 25,
        "c": 75,
        None: 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    costs = {
        pattern: sorted(rng.sample(range(9), 2))
        for pattern in [("a",), ("a", "b"), ("b", "c"), ("a", "c")]
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in costs for source in pattern]

    def score_flow(flow):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in flow.items():
            outflow[pattern] += amount
            inflow[source] += amount
        if any(amount > 2 for amount in outflow.values()) or any(
            inflow[source] > quotas[source] for source in inflow
        ):
            return -1, 0
        return outflow.total(), -sum(
            sum(costs[pattern][:amount]) for pattern, amount in outflow.items()
        )

    best_score = max(
        score_flow(dict(zip(arcs, amounts)))
        for amounts in product(range(3), repeat=len(arcs))
    )
    assert (
        score_flow(
            min_cost_max_flow(
                [(cost, pattern, 1) for pattern in costs for cost in costs[pattern]],
                quotas,
            )
        )
        == best_score
    )


def test_assigns_shared_documents_to_scarce_source_before_oversampling(
    spark_without_broadcasts,
):
    memberships = F.lit([["web"], ["web"], ["web", "books", "web"], ["books"]])[
        (F.col("doc_id") % 4).cast("int")
    ]
    docs = make_documents_df(
        spark_without_broadcasts, {doc_id: prose(doc_id, 10) for doc_id in range(400)}
    )

    def sample_assignments(df, seed):
        mix = SourcePool(df, memberships, seed=seed).mix(
            {"web": 1_000, "books": 2_000}, max_epochs=3
        )
        assert mix.routed == {"web": 1_000, "books": 2_000}
        return collect_unordered(mix.with_draws(df), "doc_id", "drawn_for")

    assignments = sample_assignments(docs, 1)
    assignment_counts = Counter(
        (max(doc_id % 4, 1), sources) for doc_id, sources in assignments
    )
    assert assignment_counts == {
        (1, ()): 100,
        (1, ("web",)): 100,
        (2, ("books",)): 100,
        (3, ("books",)): 100,
    }
    assert (
        sample_assignments(docs.repartition(3), 1)
        == assignments
        != sample_assignments(docs, 2)
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(1, 50_000)),
        (4, "a b"),
        (4, "a b"),
        (None, "c"),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") < 3, "wordless")
    )
    pool = SourcePool(docs)
    assert pool.sizes == {"wordless": 0, None: 50_005}
    mixed_df = pool.mix({"wordless": 10, None: 10**9}, max_epochs=2).apply(docs)
    assert mixed_df.columns == docs.columns
    assert collect_unordered(mixed_df, "doc_id", *CONFLICTING_COLUMNS) == {
        (3, *CONFLICTING_COLUMNS): 2,
        (4, *CONFLICTING_COLUMNS): 4,
        (None, *CONFLICTING_COLUMNS): 2,
    }


def test_empty_input_produces_empty_mix(spark):
    docs = make_documents_df(spark, []).withColumn("source", F.lit("web"))
    pool = SourcePool(docs)
    assert pool.mix(queries.compute_standard_targets(pool), 2).apply(docs).count() == 0
