"""Detect benchmark questions and answers in training texts with an Aho-Corasick automaton.

Texts and benchmark items are normalised the same way: ASCII letters are lowercased, and runs of ASCII
punctuation or whitespace collapse to one space. One automaton holds all items, so each text is scanned once,
without a shuffle. Matches are mapped back to word and character offsets in the original text.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.texts import (
    select_id_and_text,
    cache_per_worker,
    make_rowwise_udf,
    utf8,
)
from vacancylake.operators.staging import materialize_with_metrics, stage

WINDOW_WORDS = 10

# Bytes of benchmark text per automaton. The automaton needs about 50 times as much memory in each Python worker.
AUTOMATON_TEXT_BYTES = 8 * 2**20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEPARATORS + string.ascii_uppercase.encode(),
    b" " * len(_SEPARATORS) + string.ascii_lowercase.encode(),
)
_ORIGINAL_WORD = re.compile(f"[^{re.escape(_SEPARATORS.decode())}]+")

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, the ``spans`` that match the benchmark, and their ``item_ids``.

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as a question and an answer. A window is any
    ``window_words`` consecutive words of one of those texts, or the whole text if it is shorter. Spans are
    window matches, merged when overlapping or adjacent, as zero-based half-open ranges: ``first_word`` to
    ``end_word`` in words and ``start`` to ``end`` in characters of the original. Item ids are sorted strings.

    Texts that are null or have no words never match, on either side. An item with a null id is matched but
    omitted from ``item_ids``. Duplicate items count once; duplicate documents and those with a null id each get
    their own row. Texts are never truncated. Other columns are ignored. An empty benchmark produces no matches.

    A benchmark larger than ``automaton_text_bytes`` is split into shards, with one scan per shard. This does
    not affect the result.
    """
    texts = select_id_and_text(documents)
    shards = _split_benchmark(benchmark, text_columns, automaton_text_bytes)
    scans = (_scan(texts, shard, window_words) for shard in shards)
    if len(shards) == 1:
        return next(scans).drop("digest")
    grouped = reduce(DataFrame.union, map(stage, scans)).groupBy(
        "doc_id", "digest", "n_words"
    )
    merged = grouped.agg(
        _merge_spans(F.sort_array(F.flatten(F.collect_set("spans")))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
        (F.count("*") / len(shards)).cast("int").alias("copies"),
    )
    return merged.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).drop("digest", "copies")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns. Documents are not shuffled.

    The filter depends only on each row's full text, so duplicates are kept or dropped together, with or without
    an id. Texts that are null or have no words are kept. If the benchmark has several shards, intermediate
    results are staged between them so that each task needs only one automaton.
    """
    *earlier_shards, last_shard = _split_benchmark(
        benchmark, text_columns, automaton_text_bytes
    )
    for shard in earlier_shards:
        documents = stage(documents.filter(_is_clean(shard, window_words)))
    return documents.filter(_is_clean(last_shard, window_words))


def count_contaminated_words(spans: Column | str) -> Column:
    """Count the words in the spans returned by ``find_contamination``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )


def _split_benchmark(
    benchmark: DataFrame, text_columns: Sequence[str], target_bytes: int
) -> list[DataFrame]:
    """Hash-partition the distinct item ids and texts into shards of about ``target_bytes`` of text or less."""
    texts = F.explode(F.array(*map(utf8, text_columns))).alias("text")
    items = materialize_with_metrics(
        benchmark.select(F.col("item_id").cast("string"), texts).distinct()
    )
    num_shards = max(math.ceil(items.column_bytes["text"] / target_bytes), 1)
    return [
        items.rows.filter(F.pmod(F.xxhash64("item_id", "text"), num_shards) == idx)
        for idx in range(num_shards)
    ]


def _tokenize_normalized(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: Sequence[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match. Each byte decodes to one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    """Return the number of leading words that are equal in both sequences."""
    mismatches = (
        idx
        for idx, (left_word, right_word) in enumerate(zip(left, right))
        if left_word != right_word
    )
    return next(mismatches, min(len(left), len(right)))


@dataclass
class _WindowMatcher:
    """Matches word windows from benchmark items using seed-and-extend.

    The automaton indexes each item as seeds of half a window, which takes a fraction of the memory needed for
    all windows. Every window contains a complete seed, so extending each seed match finds every window.
    """

    items: list[tuple[str | None, bytes]]
    window_words: int

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, str | None]]:
        """Yield word ranges that together cover exactly the matched windows, each with its item id."""
        matches = (
            list(self._automaton.iter(_join_padded(words))) if self._automaton else []
        )
        if not matches:
            return
        word_end_offsets = np.cumsum([len(word) + 1 for word in words])
        ends = np.searchsorted(
            word_end_offsets, [end_offset for end_offset, _ in matches], "right"
        ).tolist()
        for end, (_, entries) in zip(ends, matches):
            for item_id, item, start, length in entries:
                first = end - length
                remaining = min(self.window_words, len(item)) - length
                preceding = (
                    words[max(first - remaining, 0) : first],
                    item[max(start - remaining, 0) : start],
                )
                left = _common_prefix_length(preceding[0][::-1], preceding[1][::-1])
                right = _common_prefix_length(
                    words[end : end + remaining],
                    item[start + length : start + length + remaining],
                )
                if left + right >= remaining:
                    yield first - left, end + right, item_id

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        seed_index = defaultdict(list)
        for item_id, text in self.items:
            item, radius = _tokenize_normalized(bytes(text)), self.window_words // 2
            length = (
                self.window_words - radius
                if len(item) >= self.window_words
                else max(len(item), 1)
            )
            starts = range(0, len(item) - length + 1, length)
            # Deduplicate seeds that repeat with the same context within an item.
            contexts = {
                (
                    min(pos, radius),
                    *item[max(pos - radius, 0) : pos + length + radius],
                ): pos
                for pos in starts
            }
            for start in contexts.values():
                seed_index[_join_padded(item[start : start + length])].append(
                    (item_id, item, start, length)
                )
        automaton = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            automaton.add_word(seed, entries)
        automaton.make_automaton()
        return automaton


def _make_matcher_factory(
    items: DataFrame, window_words: int
) -> Callable[[], _WindowMatcher]:
    return cache_per_worker(
        items.sparkSession,
        _WindowMatcher,
        list(map(tuple, items.collect())),
        window_words,
    )


def _is_clean(items: DataFrame, window_words: int) -> Column:
    get_matcher = _make_matcher_factory(items, window_words)
    return make_rowwise_udf(
        lambda text: not any(get_matcher().occurrences(_tokenize_normalized(text))),
        "boolean",
    )(utf8("text"))


def _scan(texts: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    get_matcher = _make_matcher_factory(items, window_words)

    def scan_text(
        text: bytes,
    ) -> tuple[int, list[tuple[int, int, int, int]], list[str]]:
        words = _tokenize_normalized(text)
        occurrences = list(get_matcher().occurrences(words))
        if not occurrences:
            return len(words), [], []
        offsets = [
            word.span()
            for word in _ORIGINAL_WORD.finditer(text.decode(errors="replace"))
        ]
        ranges = _merge_ranges(sorted((first, end) for first, end, _ in occurrences))
        spans = [
            (first, end, offsets[first][0], offsets[end - 1][1])
            for first, end in ranges
        ]
        return (
            len(words),
            spans,
            sorted({item_id for _, _, item_id in occurrences} - {None}),
        )

    scan_result = make_rowwise_udf(
        scan_text, f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
    )(utf8("text"))
    scanned = texts.select(
        "doc_id", F.xxhash64("text").alias("digest"), scan_result.alias("found")
    )
    return scanned.select("doc_id", "digest", "found.*")


def _merge_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    start, end = ranges[0]
    for next_start, next_end in ranges:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from several scans. The input must be sorted."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended_span = last.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        extended_span = extended_span.withField("end", F.greatest(last.end, span.end))
        updated = F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended_span)
        return F.when(span.first_word <= last.end_word, updated).otherwise(
            F.array_append(merged, span)
        )

    return F.aggregate(spans, F.array().cast(_SPANS_TYPE), merge_span)
