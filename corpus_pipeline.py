"""Build shuffled training shards from raw documents.

    python corpus_pipeline.py DATA_FOLDER SHARD_FOLDER

The data folder contains the ``documents``, ``labels`` and ``benchmark`` tables as ``NAME.parquet``. Each stage reads
the previous stage's full output from Parquet on shared storage, so losing an executor requires recomputing at most
part of one stage.

Every stage preserves all input columns, regardless of name, and processes text without truncation. Null text is
treated as empty, and empty input produces no shards.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from vacancylake.llm.decontamination import drop_contaminated
from vacancylake.llm.mixing import SourcePool
from vacancylake.llm.near_duplicates import drop_near_duplicates
from vacancylake.llm.quality import fit_quality_model
from vacancylake.llm.queries import (
    MAX_EPOCHS,
    NUM_SHARDS,
    is_held_out,
    read_corpus_table,
    compute_standard_targets,
)
from vacancylake.llm.sharding import assign_shards, write_shards
from vacancylake.operators.staging import stage
from vacancylake.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents outside the held-out set.

    Filtering depends only on the text, so duplicate rows are kept or dropped together, as are all rows with no words.
    If there are no labels, all documents are kept.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_quality_model(docs, labels).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of near-duplicates.

    Documents that share at least 80% of their five-word shingles are grouped transitively. Rows with no words or a
    null ID never match and are always kept. Rows with the same ID are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Filtering depends only on the text, so duplicate rows are kept or dropped together, even with null IDs.
    Rows with no words are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the standard mixture weights. Each document appears zero, one or two times.

    Null is treated as its own source. Rows with no words do not count towards a source's size.
    Duplicate rows are sampled together.
    """
    pool = SourcePool(docs)
    return pool.mix(compute_standard_targets(pool), MAX_EPOCHS).apply(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to each row, shuffling copies of a document independently.

    Every row gets a unique position, even with a null ID or text. Existing columns with these names are overwritten.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training rows with their shard and slot."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("shards", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data), arguments.shards)
