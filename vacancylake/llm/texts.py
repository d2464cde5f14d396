"""Helpers for text normalization, word splitting and n-gram hashing."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Built = TypeVar("Built")

# Matches a whitespace-delimited word.
WHITESPACE_DELIMITED_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Matches a word in lowercased text, excluding ASCII punctuation: a-z, digits and any non-ASCII character.
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum number of rows converted to Python objects at a time.
_ROWS_PER_BATCH = 256


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty("text").alias("text"),
    )


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str) -> Column:
    return text_or_empty(text).cast("binary")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only. Unlike full case folding, this is consistent across engines and locales."""
    return F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_words(
    text: Column, pattern: str = WHITESPACE_DELIMITED_WORD_PATTERN
) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(
        text_or_empty(text), F.lit(WHITESPACE_DELIMITED_WORD_PATTERN)
    ).cast("long")


def make_rowwise_udf(
    func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's values."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
            values = (
                column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: Any
) -> Callable[[], Built]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result.

    ``args`` are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def split_lowercase_words(text: bytes) -> list[bytes]:
    """Lowercase the ASCII letters of a UTF-8 text and split it on whitespace."""
    return text.lower().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def generate_odd_multipliers(namespace: str, count: int) -> np.ndarray:
    """Generate deterministic pseudo-random multipliers. Each is odd, so multiplication modulo 2**64 is a bijection."""
    return hash_words(
        [f"{namespace} {index}".encode() for index in range(count)]
    ) | np.uint64(1)


def hash_ngrams(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram, where n is ``len(multipliers)``."""
    if len(word_hashes) < len(multipliers) or not len(word_hashes):
        return word_hashes[:0]
    return np.correlate(word_hashes, multipliers, "valid")
