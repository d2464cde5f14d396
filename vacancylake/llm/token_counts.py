"""Token counts for the fields or sections of documents.

Tokens can cross section boundaries, so tokenizing sections separately would not match what a model sees.
Instead, each document is encoded once in full. Token character spans are matched to section spans, and a
token that overlaps several sections is allocated by a configurable rule. Section counts always sum to the
document total. Tokens are never shuffled or collected.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal, get_args

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake import files
from vacancylake.llm.texts import cache_per_worker, make_rowwise_udf, text_or_empty

# A token that crosses a boundary goes to the section of its first character, to the section with the largest
# character overlap (the earlier one in a tie), or to all its sections in proportion to their overlap.
AllocationRule = Literal["first", "largest", "proportional"]

# Pre-tokenization regex, applied before byte-level BPE merges. Whitespace runs over 100,000 characters are
# split into chunks, since the tokenizer's regex engine cannot handle the lookahead on much longer runs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,100000}(?!\S)|\s+"""

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The vocabulary is broadcast to every executor, so larger files are rejected.
_MAX_VOCABULARY_BYTES = 64 * 2**20


@dataclass
class ByteTokenizer:
    """A byte-level BPE tokenizer that treats special tokens as ordinary text."""

    rank_file: bytes = field(repr=False)
    split_pattern: str = SPLIT_PATTERN

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end character offsets. A character split across tokens is in each span."""
        encoding, char_start_counts, starts_mid_char = self._tables
        tokens = encoding.encode_to_numpy(text, disallowed_special=())
        token_char_counts = char_start_counts[tokens]
        ends = np.cumsum(token_char_counts)
        return ends - token_char_counts - starts_mid_char[tokens], ends

    @cached_property
    def _tables(self) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
        """The encoder and per-token lookup tables: number of UTF-8 character starts, and a starts-mid-character flag."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        char_start_counts, starts_mid_char = np.zeros(
            (2, max(ranks.values()) + 1), np.int64
        )
        continuation_bytes = bytes(range(0x80, 0xC0))
        for token, rank in ranks.items():
            char_start_counts[rank] = len(token.translate(None, continuation_bytes))
            starts_mid_char[rank] = token != token.lstrip(continuation_bytes)
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=self.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, char_start_counts, starts_mid_char


def load_tokenizer(
    spark: SparkSession, path: str | None = None, split_pattern: str = SPLIT_PATTERN
) -> ByteTokenizer:
    """Load a tiktoken rank file, defaulting to ``DEFAULT_VOCABULARY`` in the local directory ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give a rank file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
            )
        path = f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    if files.get_size_bytes(spark, path) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return ByteTokenizer(files.read_bytes(spark, path), split_pattern)


def split_paragraphs(text: Column | str) -> Column:
    """Split text into one section per line, keeping trailing newlines. The first is ``lead``, the rest ``body``."""
    lines = F.regexp_extract_all(text_or_empty(text), F.lit(r"[^\n]+\n*|\n+"), 0)
    return F.transform(
        lines,
        lambda line, index: _make_section(
            F.when(index == 0, "lead").otherwise("body"), line
        ),
    )


def fields(*names: str, separator: str = "\n") -> Column:
    """Build one section per column, appending ``separator`` to all but the last. Nulls are treated as empty."""
    suffixes = [separator] * (len(names) - 1) + [""]
    texts = (
        F.concat(text_or_empty(name), F.lit(suffix))
        for name, suffix in zip(names, suffixes)
    )
    return F.array(*map(_make_section, map(F.lit, names), texts))


def count_tokens(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    sections: Column | None = None,
    rule: AllocationRule = "largest",
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing`` (tokens that cross a section boundary) and ``sections`` columns.

    ``sections`` is an array of ``name`` and ``text`` structs, as returned by ``fields`` or ``split_paragraphs``,
    and defaults to the paragraphs of ``text``. The document is the concatenation of these texts. Each output section
    has its ``name``, ``start`` and ``end`` character offsets, and ``tokens`` count. Null or empty documents and
    sections have zero tokens. Each row is counted independently, without deduplication or truncation.
    Existing columns with the three output names are overwritten.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"the rule must be one of {get_args(AllocationRule)}")
    get_tokenizer = cache_per_worker(
        documents.sparkSession,
        ByteTokenizer,
        tokenizer.rank_file,
        tokenizer.split_pattern,
    )

    def count_row_tokens(
        row_sections: list[dict | None] | None,
    ) -> tuple[int, int, list[tuple[str | None, int, int, float]]]:
        non_null_sections = [section for section in row_sections or [] if section]
        texts = [section["text"] or "" for section in non_null_sections]
        bounds = np.cumsum([0, *map(len, texts)])
        starts, ends = get_tokenizer().spans("".join(texts))
        counts, num_crossing = allocate_tokens(starts, ends, bounds, rule)
        names = (section["name"] for section in non_null_sections)
        return (
            len(starts),
            num_crossing,
            list(zip(names, bounds.tolist(), bounds[1:].tolist(), counts.tolist())),
        )

    sections_schema = (
        "array<struct<name: string, start: long, end: long, tokens: double>>"
    )
    count_udf = make_rowwise_udf(
        count_row_tokens, f"n_tokens long, n_crossing long, sections {sections_schema}"
    )
    result = count_udf(split_paragraphs("text") if sections is None else sections)
    return documents.withColumns(
        {name: result[name] for name in ("n_tokens", "n_crossing", "sections")}
    )


def tokens_by_section(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``count_tokens`` output into total ``characters`` and ``tokens`` by ``keys`` and ``section`` name."""
    sections = counts_df.select(F.struct(*keys).alias("key"), F.inline("sections"))
    return (
        sections.groupBy("key", F.col("name").alias("section"))
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("characters"),
            F.sum("tokens").alias("tokens"),
        )
        .select("key.*", "section", "characters", "tokens")
    )


def allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: AllocationRule
) -> tuple[np.ndarray, int]:
    """Return token counts for the sections delimited by ``bounds``, and the number of boundary-crossing tokens."""
    first_sections = np.searchsorted(bounds, starts, "right") - 1
    last_sections = np.searchsorted(bounds, ends, "left") - 1
    crossing_indices = np.flatnonzero(first_sections != last_sections)
    counts = np.bincount(
        first_sections[first_sections == last_sections], minlength=len(bounds) - 1
    ).astype(float)
    for token_index in crossing_indices:
        first = first_sections[token_index]
        last = last_sections[token_index]
        overlaps = np.diff(
            np.clip(bounds[first : last + 2], starts[token_index], ends[token_index])
        )
        if rule == "proportional":
            counts[first : last + 1] += overlaps / overlaps.sum()
        else:
            counts[first + (overlaps.argmax() if rule == "largest" else 0)] += 1
    return counts, len(crossing_indices)


def _make_section(name: Column, text: Column) -> Column:
    return F.struct(name.alias("name"), text.alias("text"))
