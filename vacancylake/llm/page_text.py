"""Extract the main text of web pages by comparing each page with its nearest neighbour on the same host.

Pages with similar paths use the same template, so lines that two of them share in the same order are treated
as boilerplate and the rest as content. Markup handles the two cases that comparison cannot: marked-up
boilerplate is removed even if it differs on every page, as adverts and comments do, and prose in a marked-up
article is kept even if the neighbour quotes it.

Each page is parsed once. Only URLs are sorted, in evenly sized partitions that split up large hosts, and the
comparison shuffles line hashes instead of text.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.alignment import longest_common_subsequence
from vacancylake.llm.id_sets import left_join_sparse
from vacancylake.llm.page_lines import ARTICLE, FURNITURE, HEADLINE, extract_page_lines
from vacancylake.llm.texts import make_rowwise_udf, text_or_empty
from vacancylake.operators.ordered import with_previous_row
from vacancylake.operators.staging import stage

# Per-line features used to compare pages. A page's outline is an array of these records.
_OUTLINE_DTYPE = np.dtype(
    [("hash", "<u8"), ("length", "<u4"), ("role", "u1"), ("shared_depth", "<u4")]
)

# A neighbour with a page's headline and this fraction of its text is a duplicate, unusable for template detection.
_DUPLICATE_THRESHOLD = 0.9

_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, with one line per block.

    A null or empty page produces an empty text. Extraction uses markup alone if a page is the only one on its host,
    has no URL or id, or has only near-duplicate neighbours. Duplicate rows produce the same text. Ties between
    equally close neighbours go to the larger id. Pages are never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    parsed_html = make_rowwise_udf(_read, "lines array<string>, outline binary")("html")
    parsed = pages.select("page_id", "url", parsed_html.alias("read")).select(
        "page_id", "url", "read.*"
    )
    parsed = stage(parsed, compression="zstd").withColumn(
        "digest", F.xxhash64("outline")
    )
    outlines = parsed.filter(F.col("page_id").isNotNull() & (F.length("outline") > 0))
    neighbour_outlines = outlines.select(
        F.col("page_id").alias("neighbour_id"), F.col("outline").alias("theirs")
    )
    neighbours = (
        find_url_neighbours(outlines)
        .join(neighbour_outlines, "neighbour_id")
        .groupBy("page_id")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("closeness", "neighbour_id", "theirs")), False
            ).alias("nearest")
        )
    )
    boilerplate_indices = make_rowwise_udf(_find_boilerplate_lines, "array<int>")(
        "outline", "nearest.theirs"
    )
    deletions = stage(
        outlines.join(neighbours, "page_id", "left")
        .select("page_id", "digest", F.explode(boilerplate_indices).alias("line"))
        .groupBy("page_id")
        .agg(F.collect_set(F.struct("digest", "line")).alias("deleted"))
    )
    deleted_indices = F.filter(
        "deleted", lambda deletion: deletion.digest == F.col("digest")
    ).getField("line")
    line_indices = F.transform("lines", lambda _, index: index)
    content_lines = F.transform(
        F.array_except(line_indices, deleted_indices),
        lambda index: F.get("lines", index),
    )
    text = F.array_join(F.coalesce(content_lines, "lines"), "\n")
    return left_join_sparse(parsed, deletions, "page_id").select(
        "page_id", "url", text.alias("text")
    )


def find_url_neighbours(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``neighbour_id`` and ``closeness`` for each page's previous and next page on its host.

    When sorted by path, the page with the longest common directory prefix is one of those two.
    ``closeness`` is twice the number of shared leading directories, plus one if both paths have the same depth.
    """
    url = text_or_empty("url")
    url_parts = pages.select(
        "page_id",
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    url_parts = url_parts.filter(F.col("host") != "").distinct()
    pairs = with_previous_row(
        url_parts, ["host"], ["path", "page_id"], ["page_id", "path"]
    )
    pairs = pairs.filter(F.col("page_id") != F.col("previous.page_id"))

    def make_pair(page_col: str, neighbour_col: str) -> Column:
        return F.struct(
            F.col(page_col).alias("page_id"), F.col(neighbour_col).alias("neighbour_id")
        )

    segments = F.split("path", "/")
    previous_segments = F.split("previous.path", "/")
    segment_matches = F.array_append(
        F.zip_with(
            segments, previous_segments, lambda left, right: left.eqNullSafe(right)
        ),
        False,
    )
    closeness = 2 * F.greatest(F.array_position(segment_matches, False) - 2, F.lit(0))
    closeness += (F.size(segments) == F.size(previous_segments)).cast("int")
    symmetric_pairs = F.array(
        make_pair("page_id", "previous.page_id"),
        make_pair("previous.page_id", "page_id"),
    )
    return pairs.select(F.inline(symmetric_pairs), closeness.alias("closeness"))


def _read(html: str | None) -> tuple[list[str | None], bytes]:
    """Parse a page into its lines (null for boilerplate) and a serialized outline of all lines."""
    lines = extract_page_lines(html)
    outline = [
        (xxhash.xxh3_64_intdigest(text.encode()), len(text), role, depth)
        for text, role, depth in lines
    ]
    return [None if line.role == FURNITURE else line.text for line in lines], np.array(
        outline, _OUTLINE_DTYPE
    ).tobytes()


def _find_boilerplate_lines(
    outline: bytes, neighbours: list[bytes] | None
) -> list[int]:
    """Return the indices of template lines shared with the nearest neighbour and of lines outside the main content."""
    lines = np.frombuffer(outline, _OUTLINE_DTYPE)
    roles = lines["role"]
    is_content = roles != FURNITURE
    for neighbour in neighbours or []:
        aligned = longest_common_subsequence(
            lines["hash"].tolist(),
            np.frombuffer(neighbour, _OUTLINE_DTYPE)["hash"].tolist(),
        )
        is_unique = is_content.copy()
        is_unique[[index for index, _ in aligned]] = False
        if not _is_near_duplicate(lines, is_content, is_unique):
            is_content = is_unique | (roles == ARTICLE)
            break
    if not (roles == ARTICLE).any():
        is_content &= _find_main_content_lines(lines, is_content)
    return np.flatnonzero(~is_content & (roles != FURNITURE)).tolist()


def _is_near_duplicate(
    lines: np.ndarray, is_content: np.ndarray, is_unique: np.ndarray
) -> bool:
    """Return whether a page has no unique headline and too little unique text compared with its neighbour."""
    unique_fraction = lines["length"][is_unique].sum() / max(
        lines["length"][is_content].sum(), 1
    )
    return (
        unique_fraction < 1 - _DUPLICATE_THRESHOLD
        and not (lines["role"][is_unique] == HEADLINE).any()
    )


def _find_main_content_lines(lines: np.ndarray, is_content: np.ndarray) -> np.ndarray:
    """Return a line mask for the smallest element enclosing the content's headlines and its longest other line."""
    is_headline = is_content & (lines["role"] == HEADLINE)
    lengths = lines["length"] * (is_content & ~is_headline)
    if not is_headline.any() or not lengths.any():
        return is_content
    first, *_, last = sorted([*np.flatnonzero(is_headline), lengths.argmax()])
    element_ids = np.cumsum(
        lines["shared_depth"] < lines["shared_depth"][first + 1 : last + 1].min()
    )
    return element_ids == element_ids[first]
