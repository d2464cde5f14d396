"""Skill recommendations from association rules, evaluated by holding out one skill from each later job."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vacancylake.functions.text import normalize_skills
from vacancylake.learning.features import train_rows
from vacancylake.operators.joins import lookup
from vacancylake.operators.ranking import descending_order, top_n
from vacancylake.operators.staging import materialize, materialize_with_metrics
from vacancylake.plans.skill_network import co_occurrences
from vacancylake.session import get_shuffle_partitions

log = logging.getLogger(__name__)

RULES_SCHEMA = "skill string, suggestion string, score bigint"
POPULARITY_SCHEMA = "suggestion string, jobs bigint"

# Pseudo-count added to the confidence denominator to down-weight rare skills.
_SMOOTHING = 10
# Exponent of the popularity penalty: 0 ranks by confidence, 1 by lift.
_POPULARITY_DISCOUNT = 0.3
# Scores are scaled to integers so that their sums do not depend on summation order.
_SCORE_SCALE = 10**12
# Approximate limits on the known-skill sets and rules that a task holds in memory at once.
_SETS_PER_BLOCK = 50_000
_RULES_PER_SHARE = 1_000_000
_COGROUP_KEYS = ("block", "share")


def train(
    extractions: DataFrame,
    model_dir: str,
    train_before: date,
    min_confidence: float = 0.0,
) -> None:
    """Train on extractions before ``train_before`` and write ``rules`` and skill ``popularity`` to a new directory.

    All rules are kept by default. Set ``min_confidence`` to prune weak rules and make prediction cheaper.
    """
    a = F.col("skill_a")
    b = F.col("skill_b")
    pair_count = F.col("pair_count")
    train_df = train_rows(
        extractions, F.to_date("processed_at") < train_before, "skill suggestions"
    )
    counts = materialize(co_occurrences(train_df))
    skill_counts = materialize_with_metrics(counts.filter(a == b))
    popularity = skill_counts.select(a.alias("suggestion"), pair_count.alias("jobs"))

    directions = F.array(
        *(
            F.struct(x.alias("skill"), y.alias("suggestion"))
            for x, y in ((a, b), (b, a))
        )
    )
    pairs = counts.filter(a != b).select(F.inline(directions), pair_count)
    confident_pairs = (
        lookup(
            pairs,
            skill_counts.select(a.alias("skill"), pair_count.alias("holders")),
            ["skill"],
            ["suggestion"],
        )
        .withColumn("confidence", pair_count / (F.col("holders") + _SMOOTHING))
        .filter(F.col("confidence") >= min_confidence)
    )
    score = F.col("confidence") / F.pow("jobs", _POPULARITY_DISCOUNT) * _SCORE_SCALE
    rules = lookup(confident_pairs, popularity, ["suggestion"], ["skill"])
    rules.select(
        "skill", "suggestion", score.cast("bigint").alias("score")
    ).write.parquet(f"{model_dir}/rules")
    popularity.rows.write.parquet(f"{model_dir}/popularity")


def held_out(extractions: DataFrame, train_before: date) -> DataFrame:
    """Build the test set from extractions on or after ``train_before`` that have at least three skills.

    Returns ``id``, the first skill as ``hidden_skill`` and the remaining skills as ``known``.
    """
    size = F.array_size("members")
    return (
        extractions.filter(F.to_date("processed_at") >= train_before)
        .select("id", normalize_skills("skills").alias("members"))
        .filter(size >= 3)
        .select(
            "id",
            F.get("members", 0).alias("hidden_skill"),
            F.slice("members", 2, size).alias("known"),
        )
    )


def predict(rows: DataFrame, model_dir: str, count: int = 5) -> DataFrame:
    """Add the top ``suggestions`` for each row's ``known`` skills, and a popularity ``baseline``.

    If the rules yield too few suggestions, the list is padded with popular skills.
    """
    reader = rows.sparkSession.read
    queries = materialize_with_metrics(
        rows, most_known=F.zeroifnull(F.max(F.array_size("known")))
    )
    keyed = queries.rows.withColumn("_set", F.sort_array("known"))
    rules = reader.schema(RULES_SCHEMA).parquet(f"{model_dir}/rules")
    by_rules = _rank_by_rules(
        keyed.select(F.col("_set").alias("known")), rules, count
    ).toDF("_set", "by_rules")

    popularity = reader.schema(POPULARITY_SCHEMA).parquet(f"{model_dir}/popularity")
    limit = count + queries.metrics["most_known"]
    popular = (
        top_n(popularity, descending_order("jobs", "suggestion"), limit, "place")
        .agg(_collect_ranked_suggestions())
        .scalar()
    )
    baseline = F.slice(F.array_except(popular, "known"), 1, count)
    suggestions = F.slice(
        F.array_union(F.coalesce("by_rules", F.array()), "baseline"), 1, count
    )
    return materialize(
        lookup(keyed, by_rules, ["_set"], ["id"], "left")
        .withColumn("baseline", baseline)
        .withColumn("suggestions", suggestions)
        .drop("_set", "by_rules")
    )


def evaluate(predictions: DataFrame) -> Row:
    """Return the hit rates of ``suggestions`` and ``baseline`` on the held-out skill."""
    hit_rates = (
        F.avg(F.array_contains(name, F.col("hidden_skill")).cast("int")).alias(name)
        for name in ("suggestions", "baseline")
    )
    metrics = predictions.agg(*hit_rates).first()
    log.info("skill suggestions: hit rate %s, baseline %s", *metrics)
    return metrics


def _rank_by_rules(queries: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """For each distinct list of ``known`` skills, return the other skills with the highest total rule scores.

    Lists are hash-partitioned into blocks, and rules are sharded by suggestion (the ``share`` column). Each block
    is cogrouped with the rules for its skills in each shard, so every total is computed within one group and only
    the top-k results are shuffled.
    """
    spark = queries.sparkSession
    skill_sets = materialize_with_metrics(
        queries.filter(F.array_size("known") > 0).distinct()
    )
    num_blocks = max(
        math.ceil(skill_sets.count / _SETS_PER_BLOCK),
        spark.sparkContext.defaultParallelism,
    )
    num_shards = max(math.ceil(rules.count() / _RULES_PER_SHARE), 1)
    partitioned_sets = skill_sets.rows.withColumn(
        "block", F.pmod(F.xxhash64("known"), num_blocks)
    )
    by_skill = partitioned_sets.select(
        "block", F.explode("known").alias("skill")
    ).groupBy("skill")
    matched_rules = lookup(
        rules,
        by_skill.agg(F.collect_set("block").alias("blocks")),
        ["skill"],
        ["suggestion"],
    )
    shard = F.pmod(F.hash("suggestion"), num_shards).alias("share")
    sides = (
        partitioned_sets.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        ),
        matched_rules.select(
            "skill", "suggestion", "score", F.explode("blocks").alias("block"), shard
        ),
    )
    left, right = (
        side.repartition(get_shuffle_partitions(spark), *_COGROUP_KEYS).groupBy(
            *_COGROUP_KEYS
        )
        for side in sides
    )
    schema = "known array<string>, best array<struct<loss: bigint, suggestion: string>>"
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, count)[
        "suggestion"
    ]
    return (
        left.cogroup(right)
        .applyInArrow(_make_top_k_ranker(count), schema)
        .groupBy("known")
        .agg(top_k)
    )


def _make_top_k_ranker(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that returns each skill list's top-k suggestions and negated total scores as ``best``.

    Uses the threshold algorithm (Fagin et al.). Only candidates from each skill's highest-scoring rules are
    scored across all known skills. The search depth grows until no unseen candidate could even tie with the
    k-th result, so the output matches exhaustive scoring.
    """

    def find_top_k(
        rule_lists: list[tuple[np.ndarray, ...]], known_ids: list[int]
    ) -> Iterable[tuple[int, int]]:
        depth = 4 * count + len(known_ids)
        while rule_lists:
            heads = [
                suggestion_ids[order[:depth]] for suggestion_ids, _, order in rule_lists
            ]
            candidates = np.setdiff1d(np.concatenate(heads), known_ids)
            totals = np.zeros(len(candidates), np.int64)
            for suggestion_ids, scores, _ in rule_lists:
                indices = np.minimum(
                    suggestion_ids.searchsorted(candidates), len(suggestion_ids) - 1
                )
                totals += scores[indices] * (suggestion_ids[indices] == candidates)
            top_indices = np.lexsort((candidates, -totals))[:count]
            upper_bounds = [
                scores[order[depth]]
                for _, scores, order in rule_lists
                if depth < len(scores)
            ]
            if (
                not upper_bounds
                or len(top_indices) == count
                and (totals[top_indices] > sum(upper_bounds)).all()
            ):
                return zip(
                    totals[top_indices].tolist(), candidates[top_indices].tolist()
                )
            depth *= 4
        return ()

    def rank(skill_sets: pa.Table, rules: pa.Table) -> pa.Table:
        vocabulary = rules["suggestion"].unique().sort()
        names = vocabulary.to_pylist()
        name_to_id = {name: idx for idx, name in enumerate(names)}
        encoded = rules.append_column(
            "number", pc.index_in(rules["suggestion"], vocabulary)
        ).sort_by("number")
        by_skill = encoded.group_by("skill", use_threads=False).aggregate(
            [("number", "list"), ("score", "list")]
        )
        rule_index = {}
        for skill, *columns in zip(
            by_skill["skill"].to_pylist(),
            by_skill["number_list"],
            by_skill["score_list"],
        ):
            suggestion_ids, scores = (column.values.to_numpy() for column in columns)
            rule_index[skill] = suggestion_ids, scores, np.argsort(-scores)

        def suggest(known: list[str]) -> list[tuple[int, str]]:
            rule_lists = [rule_index[skill] for skill in known if skill in rule_index]
            return [
                (-score, names[idx])
                for score, idx in find_top_k(
                    rule_lists, [name_to_id.get(name, -1) for name in known]
                )
            ]

        result_type = pa.list_(
            pa.struct({"loss": pa.int64(), "suggestion": pa.string()})
        )
        return pa.table(
            {
                "known": skill_sets["known"],
                "best": pa.array(
                    map(suggest, skill_sets["known"].to_pylist()), result_type
                ),
            }
        )

    return rank


def _collect_ranked_suggestions() -> Column:
    return F.sort_array(F.collect_list(F.struct("place", "suggestion")))["suggestion"]
