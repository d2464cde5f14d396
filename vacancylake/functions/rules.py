"""Rule-based extraction of posting fields from text, without a language model.

Keyword rules expect text already normalized with ``fold_case``. Their patterns start with the literal word
and check the boundary with a trailing lookbehind, which lets the regex engine skip ahead through the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylake.functions.numbers import nonzero_int
from vacancylake.functions.once import complex_literal
from vacancylake.functions.text import null_to_empty, truncate

# Keywords for each category value, in priority order.
SENIORITY_WORDS = {
    "lead": ["lead"],
    "senior": ["senior"],
    "junior": ["junior"],
    "mid": ["mid"],
}
WORK_MODE_WORDS = {
    "hybrid": ["hybrid"],
    "remote": ["remote"],
    "onsite": ["onsite", "on-site", "on site"],
}
CONTRACT_TYPE_WORDS = {
    "permanent": ["permanent"],
    "temporary": ["temporary"],
    "contract": ["contract"],
}

# Phrases that indicate visa sponsorship, and negation words that mark it as refused.
VISA_PHRASES = ("sponsor", "visa", "certificate of sponsorship", "skilled worker")
REFUSAL_WORDS = ("no", "not", "cannot", "can't", "unable", "without")

# A skill term must not be followed by '+' or '#', otherwise 'c' would match 'c++'.
TERM_START = "(?<![a-z0-9])"
TERM_END = "(?![a-z0-9+#])"

_AMOUNT = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?[kK]?"
_PAY_RANGE = rf"£({_AMOUNT}) *(?:-|to) *£({_AMOUNT})"
_YEARS = r"(?i)(\d(?<!\d\d)\d?)(?:\+| *(?:-|–|to) *\d\d?)? +years"


def truncate_description(reading_limit: int | None) -> Column:
    """Truncate ``description`` for extraction. Most fit, so check byte length first to avoid counting characters."""
    text = null_to_empty("description")
    if reading_limit is None:
        return text
    return F.when(F.octet_length(text) <= reading_limit, text).otherwise(
        truncate(text, reading_limit)
    )


def fold_case(text: Column | str) -> Column:
    """Lowercase text, treating null as empty. 'İ' stays non-ASCII so that word boundaries do not shift."""
    return F.lower(F.replace(null_to_empty(text), F.lit("İ"), F.lit("ı")))


def _word_start_pattern(word: str) -> str:
    literal = re.escape(word)
    return f"{literal}(?<![a-z0-9]{literal})"


def _has_word(folded: Column, words: Iterable[str]) -> Column:
    return reduce(
        or_,
        (folded.rlike(f"{_word_start_pattern(word)}(?![a-z0-9])") for word in words),
    )


def first_matching_category(
    folded: Column, words_by_value: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first category value with a keyword in the text, or null if none match."""
    return F.coalesce(
        *(
            F.when(_has_word(folded, words), value)
            for value, words in words_by_value.items()
        )
    )


def mentions_visa(folded: Column) -> Column:
    """Check for a sponsorship phrase at the start of a word: 'visas' matches, 'envisage' does not."""
    return reduce(
        or_, (folded.rlike(_word_start_pattern(phrase)) for phrase in VISA_PHRASES)
    )


def visa_stance(folded: Column) -> Column:
    """Return 'refused' if a sentence contains a sponsorship phrase and a negation, else 'mentioned' or null."""
    has_refusal = F.exists(
        F.split(folded, r"[.!?\n]"),
        lambda sentence: mentions_visa(sentence) & _has_word(sentence, REFUSAL_WORDS),
    )
    return F.when(
        mentions_visa(folded), F.when(has_refusal, "refused").otherwise("mentioned")
    )


def experience_years(text: Column) -> Column:
    """Extract N from the first 'N years', 'N+ years' or 'N-M years'; null if there is no match or N is 0."""
    return F.nullif(F.regexp_extract(text, _YEARS, 1).try_cast("int"), F.lit(0))


def parse_salary_bounds(salary_raw: Column) -> tuple[Column, Column]:
    """Parse the lower and upper bounds of a salary field, splitting on the first ' - '."""
    parts = F.split(salary_raw, " - ", 2)
    low, high = (
        F.regexp_extract(F.get(parts, index), rf"\A£?({_AMOUNT})\z", 1)
        for index in (0, 1)
    )
    return _parse_pounds(low), _parse_pounds(high)


def first_pay_range(text: Column) -> Column:
    """Extract the first pay range, such as '£45,000 - £55k', or '' if there is no match."""
    return F.regexp_extract(text, _PAY_RANGE, 0)


def parse_range_bounds(pay_range: Column) -> tuple[Column, Column]:
    """Parse the lower and upper bounds of a range returned by ``first_pay_range``."""
    low, high = (F.regexp_extract(pay_range, _PAY_RANGE, group) for group in (1, 2))
    return _parse_pounds(low), _parse_pounds(high)


def _parse_pounds(amount: Column) -> Column:
    digits = F.translate(F.nullif(amount, F.lit("")), "K,", "k")
    return nonzero_int(F.replace(digits, F.lit("k"), F.lit("e3")))


def match_skills(folded: Column, skills_by_term: Mapping[str, Iterable[str]]) -> Column:
    """Return the sorted, distinct skills whose terms occur in the text, using a single regex pass.

    A lookahead captures the longest term after each boundary without consuming it, so matches may
    overlap. Shorter terms at the same position, such as 'sql' in 'sql server', are derived from the longest match.
    """
    terms = sorted(filter(None, skills_by_term))
    if not terms:
        return F.array().cast("array<string>")
    pattern = f"[^a-z0-9](?=({_build_trie_pattern(terms)}){TERM_END})"
    longest_matches = F.regexp_extract_all(
        F.concat(F.lit(" "), folded), F.lit(pattern), 1
    )
    implied_skills = {
        term: _skills_for_prefixes(term, skills_by_term) for term in terms
    }
    skill_lookup = complex_literal(implied_skills, "map<string,array<string>>")
    matched_skills = F.flatten(
        F.transform(longest_matches, lambda term: skill_lookup[term])
    )
    return F.sort_array(F.array_distinct(matched_skills))


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a regex from sorted terms that prefers the longest match and tests each shared prefix only once."""
    branches = [
        re.escape(first_char) + _build_trie_pattern([term[1:] for term in group])
        for first_char, group in groupby(filter(None, terms), key=lambda term: term[0])
    ]
    if "" in terms:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _skills_for_prefixes(
    term: str, skills_by_term: Mapping[str, Iterable[str]]
) -> list[str]:
    end_offsets = (boundary.start() for boundary in re.finditer(TERM_END, term))
    return [
        skill
        for end in end_offsets
        if end
        for skill in skills_by_term.get(term[:end], ())
    ]
