"""Column functions for text cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Clean text for storage: replace null with an empty string and remove NUL characters."""
    return F.replace(null_to_empty(text), F.lit("\x00"))


def truncate(text: Column, limit: int | None) -> Column:
    """Return the first ``limit`` code points, or the full text if ``limit`` is None."""
    return text if limit is None else F.substring(text, 1, limit)


def exceeds_length(text: Column | str, limit: int | None) -> Column:
    """Check whether ``truncate`` would shorten the text."""
    return F.lit(False) if limit is None else F.length(text) > limit


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim an employer, location or skill name for comparison.

    Only U+0020 is trimmed. Tabs and non-breaking spaces remain significant.
    """
    return F.lower(F.trim(name))


def normalize_skills(skills: Column | str) -> Column:
    """Normalize and deduplicate skills in order of first occurrence, dropping nulls and blanks."""
    keys = F.transform(
        F.coalesce(skills, F.array()), lambda skill: normalize_name(skill)
    )
    return F.array_except(keys, F.array(F.lit(""), F.lit(None)))
