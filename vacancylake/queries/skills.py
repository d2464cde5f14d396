"""Skill demand queries: trends, locations, salary premiums and co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.plans import skill_network, skills
from vacancylake.queries import inputs
from vacancylake.sources.warehouse import Warehouse, read_table


def canonical_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct postings per canonical skill, merging spelling variants and aliases."""
    return skills.canonical_skill_demand(*_read_extractions_and_terms(spark, data_dir))


def vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill spellings missing from the vocabulary, with a suggested skill for likely typos."""
    return skills.vocabulary_gaps(*_read_extractions_and_terms(spark, data_dir))


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's monthly share of jobs and its month-over-month growth."""
    return skills.skill_trends(inputs.jobs(spark, data_dir))


def top_skills_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five skills by demand in each location, with their local concentration."""
    return skills.top_skills_by_location(inputs.jobs(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's salary premium relative to jobs with the same seniority and location."""
    return skills.skill_salary_premium(inputs.jobs(spark, data_dir))


def approx_employers_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per skill, monthly and overall, from stored sketches."""
    sketches = skills.employer_sketches(inputs.jobs(spark, data_dir))
    stored = (
        Warehouse.empty_trial(spark).analytics("employer_sketches").replace(sketches)
    )
    return skills.employers_per_skill(stored.rows)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift."""
    return skill_network.skill_pairs(inputs.extractions(spark, data_dir))


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skill itemsets (technology stacks) of any size."""
    return skill_network.frequent_skill_sets(inputs.extractions(spark, data_dir))


def skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's centrality in the co-occurrence graph."""
    return skill_network.skill_centrality(inputs.extractions(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the skill co-occurrence graph."""
    return skill_network.skill_communities(inputs.extractions(spark, data_dir))


def similar_sponsor_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar jobs at registered sponsors for each job at an unregistered employer."""
    return skill_network.similar_sponsor_jobs(
        *inputs.read_postings_and_extractions(spark, data_dir)
    )


def _read_extractions_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.extractions(spark, data_dir), read_table(
        spark, data_dir, "skill_terms"
    )
