"""Detect licence notices with an exact set-similarity join between text blocks and notice templates.

A block matches a template if it contains a given fraction of the template's distinct words, in any order. Words
are ranked by block frequency across the corpus, rarest first, and three filters (Xiao et al., 2008)
prune candidate pairs without false negatives:

- length: the block must have enough template words to reach the required overlap;
- prefix: it must contain one of the template's rarest words, since the rest cannot reach that overlap;
- position: from that word on, both sides must have enough words left to reach that overlap.

A notice may be wrapped over several lines, so sliding windows across line breaks are also joined as blocks.

Texts are scanned once, and only words in the template vocabulary are kept. Only built-in Spark expressions
are used. Words are alphanumeric tokens, with ASCII letters lowercased.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancylake.llm.license_notices import PHRASES, TEMPLATES
from vacancylake.llm.texts import (
    ALNUM_WORD_PATTERN,
    select_id_and_text,
    lower_ascii,
    extract_words,
)
from vacancylake.operators.staging import materialize_with_metrics, stage
from vacancylake.session import create_literal_df

# A (label, notice text) pair.
Notice = tuple[str, str]

# Templates are broadcast to every executor, so their combined word count is limited.
MAX_TEMPLATE_WORDS = 500_000

LINE_END = r"\n"


class LicenseScan:
    """Scan documents once for fuzzy matches of ``templates`` and exact matches of ``phrases``.

    ``percent`` is the percentage of a template that a block must contain. ``block_end`` is a whitespace or
    punctuation delimiter regex; by default each line is a block. Null and empty texts have no words and no labels.
    Each row is scanned independently and without truncation, even if its id is null or duplicated. Other columns
    are ignored, and empty input produces empty output.

    When blocks are lines, a notice may span any number of them, within a window of twice the longest template's
    word count. A line with at most one word is not considered wrapped, so a notice cannot continue past it.
    """

    def __init__(
        self,
        documents: DataFrame,
        templates: Sequence[Notice] = TEMPLATES,
        phrases: Sequence[Notice] = PHRASES,
        percent: int = 85,
        block_end: str = LINE_END,
    ) -> None:
        self._templates = [
            (label, sorted(set(_tokenize(text)))) for label, text in templates
        ]
        if (
            not 0 < percent <= 100
            or sum(len(words) for _, words in self._templates) > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"expected a percentage from 1 to 100, and {MAX_TEMPLATE_WORDS:,} template words at most"
            )
        self._spark = documents.sparkSession
        self._percent = percent
        self._wraps = block_end == LINE_END
        self._reach = 2 * max(
            (len(_tokenize(text)) for _, text in templates), default=0
        )
        vocabulary = sorted({word for _, words in self._templates for word in words})

        def mask_non_template_words(block: Column) -> Column:
            return F.transform(block, lambda word: F.when(word.isin(vocabulary), word))

        blocks = F.transform(
            F.split(lower_ascii("text"), block_end),
            lambda block: extract_words(block, ALNUM_WORD_PATTERN),
        )
        self._read = stage(
            select_id_and_text(documents)
            .select(
                "doc_id", F.xxhash64("text").alias("digest"), blocks.alias("blocks")
            )
            .withColumn("words", F.flatten("blocks"))
            .select(
                F.struct("doc_id", "digest").alias("document"),
                F.size("words").cast("long").alias("n_words"),
                _find_phrase_matches(F.col("words"), phrases).alias("quotes"),
                F.transform("blocks", mask_non_template_words).alias("in_place"),
            )
            .withColumn("blocks", F.transform("in_place", _distinct_words))
        )

    def matches(self) -> DataFrame:
        """Return all matches: ``doc_id``, ``block`` and ``template`` (both 0-based), ``label`` and ``containment``."""
        return self._matches(self._blocks).select(
            "document.doc_id", "block", "template", "label", "containment"
        )

    def by_document(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``quotes``, ``labels`` and ``score`` for each input row.

        ``quotes`` holds the 0-based ``word`` offset and ``label`` of each phrase match. ``labels`` holds the sorted
        labels of phrase and template matches. Related notices differ by only a word or two, so a match is dropped
        if a better one covers the same words of its block; ties keep both. ``score`` is the highest
        containment: 1 for a phrase match, and 0 if nothing matched.
        """
        block_matches = F.col("found")

        def is_dominated(match: Column) -> Column:
            def dominates(other: Column) -> Column:
                is_better = (F.size(other.common) > F.size(match.common)) | (
                    other.containment > match.containment
                )
                return is_better & (
                    F.size(F.array_except(match.common, other.common)) == 0
                )

            return F.exists(block_matches, dominates)

        matches = self._matches(self._blocks)
        if self._wraps:
            matches = stage(matches)
            matches = matches.unionByName(self._matches(self._wrapped_blocks(matches)))
        document_labels = (
            matches.groupBy("document", "block")
            .agg(
                F.collect_list(F.struct("label", "containment", "common")).alias(
                    "found"
                )
            )
            .select(
                "document",
                F.inline(F.filter(block_matches, lambda match: ~is_dominated(match))),
            )
            .groupBy("document")
            .agg(
                F.collect_set("label").alias("matched"),
                F.max("containment").alias("best"),
            )
        )
        return self._read.join(document_labels, "document", "left").select(
            "document.doc_id",
            "n_words",
            "quotes",
            F.sort_array(
                F.array_union("quotes.label", F.coalesce("matched", F.array()))
            ).alias("labels"),
            F.when(F.size("quotes") > 0, 1.0)
            .otherwise(F.coalesce("best", F.lit(0.0)))
            .alias("score"),
        )

    def _needed(self, words: Sequence[str]) -> int:
        return -(-len(words) * self._percent // 100)

    @property
    def _blocks(self) -> DataFrame:
        return self._read.select(
            "document", F.posexplode("blocks").alias("block", "words")
        )

    def _wrapped_blocks(self, line_matches: DataFrame) -> DataFrame:
        """Build a sliding window at each template word, for documents whose full text matches a template.

        Windows get negative block indices. Words already covered by a single-line match are masked, since two
        adjacent notices could otherwise combine into a false match for a third.
        """
        full_texts = self._read.select(
            "document", F.lit(0).alias("block"), F.flatten("blocks").alias("words")
        )
        matched_words = line_matches.select(
            "document", "block", F.explode("template_words").alias("word")
        )
        candidates = (
            self._matches(full_texts.withColumn("words", F.array_distinct("words")))
            .select("document")
            .distinct()
        )
        matched_by_document = matched_words.groupBy("document").agg(
            F.collect_set(F.struct("block", "word")).alias("taken")
        )

        def mask_and_pad_line(line: Column, line_index: Column) -> Column:
            def mask_matched_word(word: Column) -> Column:
                is_matched = F.array_contains(
                    "taken", F.struct(line_index.alias("block"), word.alias("word"))
                )
                return F.when(word.isNull() | is_matched, None).otherwise(word)

            padding = F.when(F.size(line) > 1, 0).otherwise(self._reach)
            return F.concat(
                F.transform(line, mask_matched_word),
                F.array_repeat(F.lit(None).cast("string"), padding),
            )

        def build_window(word: Column, position: Column) -> Column:
            return F.when(
                word.isNotNull(),
                _distinct_words(F.slice("running", position + 1, self._reach)),
            )

        return (
            self._read.join(
                candidates.join(matched_by_document, "document", "left"), "document"
            )
            .select(
                "document",
                F.explode(
                    F.array(F.flatten(F.transform("in_place", mask_and_pad_line)))
                ).alias("running"),
            )
            .select(
                "document",
                F.posexplode(
                    F.array_compact(F.transform("running", build_window))
                ).alias("run", "words"),
            )
            .select("document", (-1 - F.col("run")).alias("block"), "words")
        )

    def _matches(self, blocks: DataFrame) -> DataFrame:
        entries = self._ranked_entries
        prefixes = entries.filter(F.col("remaining") >= F.col("needed"))
        prefix_words = sorted({row.word for row in prefixes.select("word").collect()})
        templates = entries.groupBy("template", "label").agg(
            F.collect_list("rank").alias("template_ranks"),
            F.collect_list("word").alias("template_words"),
        )

        min_overlap = min(
            (self._needed(words) for _, words in self._templates), default=1
        )
        ranked_blocks = (
            blocks.filter(
                (F.size("words") >= min_overlap)
                & F.exists("words", lambda word: word.isin(prefix_words))
            )
            .select("document", "block", F.explode("words").alias("word"))
            .join(F.broadcast(entries.select("word", "rank").distinct()), "word")
            .groupBy("document", "block")
            .agg(F.sort_array(F.collect_set("rank")).alias("ranks"))
        )
        candidates = (
            ranked_blocks.select(
                "document",
                "block",
                "ranks",
                F.posexplode("ranks").alias("position", "rank"),
            )
            .join(F.broadcast(prefixes.select("rank", "template", "needed")), "rank")
            .filter(F.size("ranks") - F.col("position") >= F.col("needed"))
        )
        common_ranks = F.col("common")
        return (
            candidates.join(F.broadcast(templates), "template")
            .withColumn("common", F.array_intersect("ranks", "template_ranks"))
            # A pair can join on several words. Keep only the rarest to avoid a separate deduplication step.
            .filter(
                (F.size(common_ranks) >= F.col("needed"))
                & (F.array_min(common_ranks) == F.col("rank"))
            )
            .withColumn("containment", F.size(common_ranks) / F.size("template_ranks"))
        )

    @cached_property
    def _ranked_entries(self) -> DataFrame:
        """One row per template and word, with its global ``rank`` and the ``remaining`` word count (inclusive)."""
        template_words = create_literal_df(
            self._spark,
            (
                (template_index, label, self._needed(words), word)
                for template_index, (label, words) in enumerate(self._templates)
                for word in words
            ),
            "template int, label string, needed int, word string",
        )
        frequencies = (
            self._blocks.select(F.explode("words").alias("word"))
            .groupBy("word")
            .count()
        )
        return materialize_with_metrics(
            template_words.join(frequencies, "word", "left")
            .withColumn("rank", F.dense_rank().over(Window.orderBy("count", "word")))
            .withColumn(
                "remaining",
                F.row_number().over(
                    Window.partitionBy("template").orderBy(F.desc("rank"))
                ),
            )
        ).rows


def _tokenize(text: str) -> list[str]:
    return re.findall(ALNUM_WORD_PATTERN, text.encode().lower().decode())


def _distinct_words(words: Column) -> Column:
    return F.array_compact(F.array_distinct(words))


def _find_phrase_matches(words: Column, phrases: Sequence[Notice]) -> Column:
    """Return the starting ``word`` offset and ``label`` of each phrase match, sorted by offset."""

    def find_occurrences(label: str, phrase: list[str]) -> Column:
        def match_at(word: Column, position: Column) -> Column:
            is_match = (word == phrase[0]) & (
                F.slice(words, position + 1, len(phrase)) == F.lit(phrase)
            )
            return F.when(
                is_match,
                F.struct(
                    position.cast("long").alias("word"), F.lit(label).alias("label")
                ),
            )

        is_candidate = F.array_contains(words, max(phrase, key=len))
        return F.when(
            is_candidate, F.array_compact(F.transform(words, match_at))
        ).otherwise(F.array())

    empty_matches = F.array().cast("array<struct<word: long, label: string>>")
    return F.sort_array(
        F.concat(
            empty_matches,
            *(
                find_occurrences(label, _tokenize(text))
                for label, text in phrases
                if _tokenize(text)
            ),
        )
    )
