"""Shared ML utilities: time-based train/test splitting and text feature extraction."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Training stops on convergence. Reaching this limit instead logs a warning.
MAX_ITERATIONS = 100

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def data_split(label_col: str, train_before: date) -> Column:
    """Return 'unlabelled' where ``label_col`` is null, otherwise 'train' or 'test' based on the load date."""
    return (
        F.when(F.col(label_col).isNull(), UNLABELLED)
        .when(F.to_date("scraped_at") < train_before, TRAIN)
        .otherwise(TEST)
    )


def in_split(name: str) -> Column:
    return F.col("data_split") == name


def train_rows(df: DataFrame, is_train: Column, model_name: str) -> DataFrame:
    """Return the training rows, logging a warning if there are none."""
    train_df = df.filter(is_train)
    if train_df.isEmpty():
        log.warning(
            "%s: no labelled row lies before the split, so nothing is learned",
            model_name,
        )
    return train_df


def warn_if_not_converged(iterations: int, model_name: str) -> None:
    if iterations >= MAX_ITERATIONS:
        log.warning(
            "%s: the fit had not converged after %d iterations", model_name, iterations
        )


def tokenize(lowercase_text: Column | str) -> Column:
    """Split lowercase text into tokens, preserving '+' and '#' to distinguish 'c++' and 'c#' from 'c'."""
    return F.split(lowercase_text, r"[^a-z0-9+#\p{L}]+")


def prefix_features(prefix: str, values: Column) -> Column:
    """Prefix each value so that the same token in different fields produces distinct features."""
    return F.transform(values, lambda value: F.concat_ws("=", F.lit(prefix), value))


def add_hashed_features(df: DataFrame, terms: Column, num_features: int) -> DataFrame:
    """Add ``features``, a binary vector of hashed terms. Its fixed dimension bounds the model size."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")
