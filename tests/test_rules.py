import re
from random import Random

import pytest

from tests.odd_tables import TERMS
from tests.results import apply_to_texts, collect_by_key, collect_ordered
from tests.rows import extraction, make_table_df, posting, skill_term_rows
from vacancylake.functions import rules
from vacancylake.plans.extraction import extract_with_rules, with_lowercase_text
from vacancylake.plans.vocabulary import Vocabulary


def assert_rule_extracts(spark, rule, expected):
    assert (
        apply_to_texts(spark, lambda text: rule(rules.fold_case(text)), expected)
        == expected
    )


def test_experience_years_uses_first_number_of_first_match(spark):
    expected = {
        "3 years, or 5 years": 3,
        "10+ YEARS": 10,
        "2 – 4   years": 2,
        "1to3 years": 1,
        "0 years, then 4 years": None,
        "123 years": None,
        "5 yrs or 1 year": None,
        "7years": None,
        None: None,
    }
    assert apply_to_texts(spark, rules.experience_years, expected) == expected


def test_visa_stance_matches_word_prefixes_and_same_sentence_negation(spark):
    expected = {
        "VISAS welcome": "mentioned",
        "<b>Skilled Worker</b> route": "mentioned",
        "No agencies. We sponsor.": "mentioned",
        "Notable sponsorship": "mentioned",
        "We sponsor! But we can't offer a visa": "refused",
        "We do not envisage it": None,
        "skilled  worker": None,
        None: None,
    }
    assert_rule_extracts(spark, rules.visa_stance, expected)


def test_category_uses_highest_priority_whole_word_match(spark):
    expected = {
        "Remote or HYBRID": "hybrid",
        "not remote, on-site": "remote",
        "work remotely or on site": "onsite",
        "on  site": None,
        "éremote_": "remote",
        "İremote": "remote",
        "2remote": None,
    }
    assert_rule_extracts(
        spark,
        lambda text: rules.first_matching_category(text, rules.WORK_MODE_WORDS),
        expected,
    )


def test_seniority_in_title_takes_precedence_over_description(spark):
    postings = [
        posting(1, title="Mid-Level Analyst", description="You lead."),
        posting(2, title="Leading firm", description="junior or senior"),
        posting(3, title=None, description="amid"),
    ]
    extracted_df = extract_with_rules(make_table_df(spark, "raw_jobs", postings))
    assert collect_by_key(extracted_df, "id", "seniority", "found_in") == {
        1: ("mid", "title"),
        2: ("senior", "description"),
        3: (None, None),
    }


def test_salary_falls_back_to_description_when_field_has_no_valid_amount(spark):
    description = "£500 bonus, pay £40,000.50 to £45.5K, later £1 - £2"
    expected = {
        "45000.0 - 55000.49": (45_000, 55_000, "field"),
        "None - £60k": (None, 60_000, "field"),
        "70000": (70_000, None, "field"),
        "1 - 2 - 3": (1, None, "field"),
        "0 - 2147483648": (40_001, 45_500, "text"),
        "45,00 - 50\n": (40_001, 45_500, "text"),
        None: (40_001, 45_500, "text"),
    }
    postings = [
        posting(job_id, salary_raw=salary_raw, description=description)
        for job_id, salary_raw in enumerate(expected)
    ]
    extracted_df = extract_with_rules(make_table_df(spark, "raw_jobs", postings))
    assert (
        collect_by_key(
            extracted_df, "salary_raw", "salary_min", "salary_max", "salary_source"
        )
        == expected
    )


def test_rules_scan_full_text_unless_code_point_limit_is_set(spark):
    postings_df = make_table_df(
        spark,
        "raw_jobs",
        [posting(n, description="🚀" * n + "visa") for n in (2_996, 2_997)],
    )
    assert collect_by_key(
        extract_with_rules(postings_df, reading_limit=3_000), "id", "sponsors_visa"
    ) == {2_996: True, 2_997: False}
    assert collect_by_key(extract_with_rules(postings_df), "id", "sponsors_visa") == {
        2_996: True,
        2_997: True,
    }


@pytest.fixture(params=[1_000, 0], ids=["compiled", "joined"])
def vocabulary(request, spark):
    return Vocabulary(
        make_table_df(spark, "skill_terms", skill_term_rows(TERMS)),
        max_compiled=request.param,
    )


def test_find_in_text_matches_per_term_regex_search(spark, vocabulary):
    rng = Random(1)
    fragments = [*TERMS, "SQL", "Script", "asp", "é", "2", "+", "#", *" /.\n" * 3]
    titles = ["".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(500)]

    def find_expected_skills(title):
        matched_terms = (
            term
            for term in TERMS
            if re.search(f"(?i)(?<![a-z0-9]){re.escape(term)}(?![a-z0-9+#])", title)
        )
        return sorted({TERMS[term] for term in matched_terms if term})

    postings = [
        posting(job_id, title=title, description=None)
        for job_id, title in enumerate(titles)
    ]
    skills_df = vocabulary.find_in_text(
        with_lowercase_text(make_table_df(spark, "raw_jobs", postings)), "skills"
    )
    assert collect_by_key(skills_df, "id", "skills") == dict(
        enumerate(map(find_expected_skills, titles))
    )


def test_translate_maps_aliases_to_distinct_canonical_skills(spark, vocabulary):
    extractions = [
        extraction(1, 1, skills=[" K8S", "sql", "kubernetes", "cobol", None]),
        extraction(2, 2, skills=None),
    ]
    translated_df = vocabulary.translate(
        make_table_df(spark, "processed_jobs", extractions), "skills", "known"
    )
    assert collect_ordered(translated_df.orderBy("id"), "known") == [
        ["Kubernetes", "SQL"],
        [],
    ]
