"""Column expressions that format jobs for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylake.functions.text import null_to_empty

# Symbols for boolean flags, and badges for the two kinds of sponsorship evidence.
YES = "✅"
NO = "❌"
VISA_BADGE = "🛂"
REGISTER_BADGE = "✅ HO Sponsor"


def flag_label(flag_col: str) -> Column:
    """Format a boolean column as a check mark for true, or a cross for false or null."""
    return F.when(F.col(flag_col), YES).otherwise(NO)


def listing_label() -> Column:
    """Format a job's title, company and location as one line of Markdown."""
    return F.concat(
        F.lit("**"),
        null_to_empty("title"),
        F.lit("** at **"),
        null_to_empty("company"),
        F.lit("** · "),
        null_to_empty("location"),
    )


def apply_label() -> Column:
    """Return the listing label followed by the salary and a badge for each true sponsorship flag."""
    return F.concat_ws(
        " ",
        listing_label(),
        F.lit("·"),
        null_to_empty("salary_raw"),
        F.when(F.col("sponsors_visa"), VISA_BADGE).otherwise(""),
        F.when(F.col("on_sponsor_register"), REGISTER_BADGE).otherwise(""),
    )


def apply_link() -> Column:
    """Return the job's URL if it starts with ``http``, otherwise null."""
    return F.when(F.col("url").startswith("http"), F.col("url"))


def leading_skills(limit: int) -> Column:
    """Format the first ``limit`` skills as a comma-separated string, skipping nulls."""
    return F.concat_ws(", ", F.slice("skills", 1, limit))
