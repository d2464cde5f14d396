"""Predefined corpus reports. Each takes a Spark session and a directory of ``NAME.parquet`` tables."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.llm.decontamination import find_contamination, count_contaminated_words
from vacancylake.llm.fingerprints import Fingerprinter
from vacancylake.llm.licenses import LicenseScan
from vacancylake.llm.mixing import Source, SourcePool, capped_targets
from vacancylake.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from vacancylake.llm.page_text import extract_main_text
from vacancylake.llm.quality import ACCEPTANCE_THRESHOLD, fit_quality_model
from vacancylake.llm.sharding import assign_shards
from vacancylake.llm.texts import utf8, word_count
from vacancylake.llm.token_counts import count_tokens, load_tokenizer
from vacancylake.operators.staging import repartition_if_small
from vacancylake.session import create_literal_df

NUM_SHARDS = 24

# Standard mix: source weights (assigned round-robin), size relative to the corpus, and maximum epochs.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# Storage overhead per document in bytes, excluding its text.
_RECORD_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the 25% of documents held out for testing the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def compute_standard_targets(pool: SourcePool) -> dict[Source, float]:
    """Return each source's target size in the standard mix. Weights are assigned in name order, nulls last."""
    sizes = pool.sizes
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle(SOURCE_WEIGHTS),
        )
    )
    return capped_targets(sizes, weights, MIX_SHARE * sum(sizes.values()), MAX_EPOCHS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (80% word-bigram similarity) and whether it is the one retained."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, from a model trained without the held-out labels."""
    documents = _read_documents(spark, data_dir)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: contaminated word count, matched items and spans."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        count_contaminated_words("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the standard mix, with its source's size and target."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text", "source")
    pool = SourcePool(documents)
    targets = compute_standard_targets(pool)
    source_rows = [
        (source, size, targets[source]) for source, size in pool.sizes.items()
    ]
    sources = create_literal_df(
        spark, source_rows, "name string, source_size long, target double"
    )
    return (
        pool.mix(targets, MAX_EPOCHS)
        .with_draws(documents.withColumn("size", word_count("text")))
        .select("doc_id", "source", "size", F.size("drawn_for").alias("copies"))
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "source",
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts per document and per paragraph."""
    counts = count_tokens(_read_documents(spark, data_dir), load_tokenizer(spark))
    return counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        repartition_if_small(read_corpus_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by known phrase or by license notice."""
    scan_results = LicenseScan(_read_documents(spark, data_dir)).by_document()
    return scan_results.select(
        "doc_id",
        "n_words",
        F.size("quotes").cast("long").alias("n_base"),
        F.array_min("quotes.word").alias("first_word"),
        F.array_max("quotes.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("quotes.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its stored size and a checksum of its text.

    Shards are balanced by row count (``law`` is ``rows``). Changing the shard count reassigns all rows,
    so ``grown_shard`` is always null.
    """
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + _RECORD_BYTES).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, for estimating pairwise similarity."""
    return (
        Fingerprinter()
        .add_to(_read_documents(spark, data_dir))
        .select("doc_id", "fingerprint")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir))
