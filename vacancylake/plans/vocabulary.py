"""Match skill vocabulary terms in text and map terms to canonical skills."""

from __future__ import annotations

from collections import defaultdict
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vacancylake.functions.once import complex_literal
from vacancylake.functions.rules import TERM_END, TERM_START, fold_case, match_skills
from vacancylake.functions.text import normalize_skills
from vacancylake.operators.joins import lookup

MAX_COMPILED_TERMS = 2_000

# Matches a run of ASCII letters and digits, or any other single character.
_TOKEN_PATTERN = "(?s)[a-z0-9]+|."


class Vocabulary:
    """A lookup table that maps each unique ``term`` to its canonical ``skill``.

    Up to ``max_compiled`` terms are inlined in the query plan to avoid a shuffle. Larger vocabularies
    fall back to a join, with identical results. Input rows must have a unique ``id``.
    """

    def __init__(
        self, terms: DataFrame, max_compiled: int = MAX_COMPILED_TERMS
    ) -> None:
        self._terms = terms.select(
            "term", "skill", fold_case("term").alias("folded_term")
        )
        self._max_compiled = max_compiled

    @cached_property
    def _compiled(self) -> list[Row] | None:
        entries = self._terms.limit(self._max_compiled + 1).collect()
        return entries if len(entries) <= self._max_compiled else None

    def skills(self) -> DataFrame:
        """Return the distinct canonical skills."""
        return self._terms.select("skill").distinct()

    def find_in_text(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column of the sorted, distinct skills whose terms occur in ``folded_text``."""
        text = F.col("folded_text")
        if self._compiled is not None:
            skills_by_term = defaultdict(list)
            for entry in self._compiled:
                skills_by_term[entry.folded_term].append(entry.skill)
            return df.withColumn(output_col, match_skills(text, skills_by_term))

        escaped_term = F.regexp_replace("folded_term", r"\p{Punct}", r"\\$0")
        patterns_by_first_token = self._terms.filter(F.col("term") != "").select(
            F.regexp_extract("folded_term", _TOKEN_PATTERN, 0).alias("token"),
            F.concat(F.lit(TERM_START), escaped_term, F.lit(TERM_END)).alias("pattern"),
            "skill",
        )
        tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0))
        candidates = (
            lookup(
                df.select("id", F.explode(tokens).alias("token")),
                patterns_by_first_token,
                ["token"],
                ["id"],
            )
            .groupBy("id")
            .agg(F.collect_list(F.struct("pattern", "skill")).alias("_candidates"))
        )
        matched_skills = F.filter(
            "_candidates", lambda candidate: F.regexp_like(text, candidate.pattern)
        )["skill"]
        skills = F.sort_array(F.array_distinct(F.coalesce(matched_skills, F.array())))
        return (
            df.join(candidates, "id", "left")
            .withColumn(output_col, skills)
            .drop("_candidates")
        )

    def translate(self, df: DataFrame, terms_col: str, output_col: str) -> DataFrame:
        """Add a column of the sorted, distinct canonical skills for ``terms_col``, ignoring unknown terms."""
        normalized_terms = normalize_skills(terms_col)
        if self._compiled is not None:
            skill_map = complex_literal(
                {entry.term: entry.skill for entry in self._compiled},
                "map<string,string>",
            )
            matched_skills = F.array_compact(
                F.transform(normalized_terms, lambda term: skill_map[term])
            )
            return df.withColumn(
                output_col, F.sort_array(F.array_distinct(matched_skills))
            )

        mentions = df.select("id", F.explode(normalized_terms).alias("term"))
        return with_skill_lists(
            df, lookup(mentions, self._terms, ["term"], ["id"]), output_col
        )


def with_skill_lists(df: DataFrame, matches: DataFrame, output_col: str) -> DataFrame:
    """Add each row's sorted, distinct skills from ``matches`` (``id``, ``skill``), bounded by the vocabulary size."""
    skills_by_id = matches.groupBy("id").agg(
        F.sort_array(F.collect_set("skill")).alias("_found")
    )
    return (
        df.join(skills_by_id, "id", "left")
        .withColumn(output_col, F.coalesce("_found", F.array()))
        .drop("_found")
    )
