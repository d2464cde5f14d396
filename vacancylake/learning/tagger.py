"""A skill tagger that learns which unigrams and bigrams predict the skills extracted by the language model.

A phrase becomes a cue for the skill it co-occurs with most often, provided nearly every posting that
contains the phrase has that skill. Training is a single counting pass, and the model is a lookup table.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vacancylake.functions.rules import truncate_description
from vacancylake.learning.features import TEST, TRAIN, data_split, in_split, train_rows
from vacancylake.learning.phrases import count_by_label, phrase_ids
from vacancylake.operators.joins import lookup
from vacancylake.operators.staging import materialize, repartition_if_small
from vacancylake.plans.postings import with_latest_extraction
from vacancylake.plans.vocabulary import Vocabulary, with_skill_lists

log = logging.getLogger(__name__)

CUES_SCHEMA = "phrase int, skill string, confidence double"

# Only observed phrases are stored, so the hash space can be as large as an int allows.
_NUM_FEATURES = 2**30


def examples(
    postings: DataFrame,
    extractions: DataFrame,
    vocabulary: Vocabulary,
    train_before: date,
    max_description_length: int | None = None,
) -> DataFrame:
    """Return each posting's ``id``, ``data_split``, ``labels`` and hashed ``phrases``."""
    text = F.concat_ws("\n", "title", truncate_description(max_description_length))
    phrases = repartition_if_small(postings).select(
        "id", "scraped_at", phrase_ids(text, _NUM_FEATURES).alias("phrases")
    )
    extracted = with_latest_extraction(phrases, extractions, "skills", how="left")
    return materialize(
        vocabulary.translate(extracted, "skills", "known")
        .withColumn(
            "labels", F.when(F.col("extraction_id").isNotNull(), F.col("known"))
        )
        .select(
            "id",
            data_split("labels", train_before).alias("data_split"),
            "labels",
            "phrases",
        )
    )


def train(df: DataFrame, model_dir: str, min_confidence: float = 0.75) -> None:
    """Learn cue phrases from the training split and write them to a new directory.

    Confidence is smoothed by adding two to the denominator, so that a rare phrase cannot become
    a cue by chance.
    """
    # Append a null label to every posting; its count is the phrase's document frequency.
    train_df = train_rows(df, in_split(TRAIN), "skill tags")
    train_df = train_df.withColumn(
        "labels", F.array_append("labels", F.lit(None).cast("string"))
    )
    top_skill = F.max(
        F.when(
            F.col("label").isNotNull(), F.struct("rows", F.col("label").alias("skill"))
        )
    )
    (
        count_by_label(train_df)
        .groupBy("phrase")
        .agg(top_skill.alias("best"), F.max("rows").alias("holders"))
        .select(
            "phrase",
            "best.skill",
            (F.col("best.rows") / (F.col("holders") + 2)).alias("confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
        .write.parquet(model_dir)
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``phrases`` with ``predicted``, the sorted skills of the matching cues in the saved model."""
    cues = df.sparkSession.read.schema(CUES_SCHEMA).parquet(model_dir)
    matches = lookup(
        df.select("id", F.explode("phrases").alias("phrase")), cues, ["phrase"], ["id"]
    )
    return materialize(with_skill_lists(df.drop("phrases"), matches, "predicted"))


def evaluate(predictions: DataFrame) -> Row:
    """Return the micro-averaged ``precision`` and ``recall`` on the test split."""
    true_positives = F.sum(F.array_size(F.array_intersect("labels", "predicted")))
    precision, recall = (
        F.try_divide(true_positives, F.sum(F.array_size(tags)))
        for tags in ("predicted", "labels")
    )
    metrics = (
        predictions.filter(in_split(TEST))
        .agg(precision.alias("precision"), recall.alias("recall"))
        .first()
    )
    log.info("skill tags: test precision %s, recall %s", *metrics)
    return metrics
