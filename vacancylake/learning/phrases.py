"""Vectorized token hashing and counting for long texts, using Arrow batches.

A description contains hundreds of tokens. Spark's built-in tokenizer and hashing transformers allocate
an object per token, which is several times slower than these columnar operations.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Preserve '+' and '#' in tokens to distinguish 'c++' and 'c#' from 'c'.
_SEPARATORS = string.punctuation.replace("+", "").replace("#", "")
_TO_LOWER_CASE_WORDS = bytes.maketrans(
    (string.ascii_uppercase + _SEPARATORS).encode(),
    (string.ascii_lowercase + " " * len(_SEPARATORS)).encode(),
)


def phrase_ids(text: Column, num_features: int) -> Column:
    """Return the sorted, distinct hashes of a text's unigrams and bigrams, modulo ``num_features``."""

    @F.arrow_udf("array<int>")
    def hash_phrases(texts: pa.Array) -> pa.Array:
        row_ids, hashes = _hash_words(texts)
        same_row = row_ids[:-1] == row_ids[1:]
        bigram_hashes = (hashes[:-1] * 31 + hashes[1:])[same_row]
        return _build_id_lists(
            [(row_ids, hashes), (row_ids[1:][same_row], bigram_hashes)],
            len(texts),
            num_features,
        )

    return hash_phrases(text)


def word_vector(texts: list[Column], num_features: int) -> Column:
    """Return a sparse binary vector of hashed tokens. A token maps to a different feature per column of ``texts``."""

    @F.arrow_udf(VectorUDT())
    def hash_words(*fields: pa.Array) -> pa.Array:
        num_rows = len(fields[0])
        parts = [
            (row_ids, hashes + field_idx)
            for field_idx, (row_ids, hashes) in enumerate(map(_hash_words, fields))
        ]
        indices = _build_id_lists(parts, num_rows, num_features)
        values = pa.ListArray.from_arrays(indices.offsets, np.ones(len(indices.values)))
        vector_types = np.zeros(num_rows, np.int8)
        sizes = np.full(num_rows, num_features, np.int32)
        return pa.StructArray.from_arrays(
            [vector_types, sizes, indices, values], VectorUDT.sqlType().names
        )

    return hash_words(*texts)


def count_by_label(df: DataFrame) -> DataFrame:
    """Count the rows per (``phrase``, ``label``) pair, taken from the ``phrases`` and ``labels`` arrays."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = pa.table(
                {
                    "label": batch["labels"].flatten(),
                    "row": pc.list_parent_indices(batch["labels"]),
                }
            )
            rows_by_label = labels.group_by("label", use_threads=False).aggregate(
                [("row", "list")]
            )
            for label, row_ids in zip(
                rows_by_label["label"], rows_by_label["row_list"], strict=True
            ):
                phrases, counts = pc.value_counts(
                    batch["phrases"].take(row_ids.values).flatten()
                ).flatten()
                yield pa.record_batch(
                    {
                        "phrase": phrases,
                        "label": pa.repeat(label, len(phrases)),
                        "rows": counts,
                    }
                )

    batch_counts = df.select("phrases", "labels").mapInArrow(
        count_batches, "phrase int, label string, rows bigint"
    )
    return batch_counts.groupBy("phrase", "label").agg(F.sum("rows").alias("rows"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize a batch and return the row index and 64-bit hash of each token, in order."""
    validity, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(data.to_pybytes().translate(_TO_LOWER_CASE_WORDS))
    cleaned = pa.Array.from_buffers(
        texts.type,
        len(texts),
        [validity, offsets, normalized_data],
        offset=texts.offset,
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))
    encoded = pc.dictionary_encode(tokens.flatten())
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    return pc.list_parent_indices(tokens).to_numpy(), hashes[encoded.indices.to_numpy()]


def _build_id_lists(
    parts: list[tuple[np.ndarray, np.ndarray]], num_rows: int, num_features: int
) -> pa.ListArray:
    """Return each row's sorted, distinct hashes modulo ``num_features``."""
    flat_indices = np.sort(
        np.concatenate(
            [
                row_ids * num_features + (hashes % num_features).astype(np.int64)
                for row_ids, hashes in parts
            ]
        )
    )
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) != 0]
    offsets = np.searchsorted(flat_indices, np.arange(num_rows + 1) * num_features)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (flat_indices % num_features).astype(np.int32)
    )
