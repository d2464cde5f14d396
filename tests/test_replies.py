"""Test parsing of model replies. All replies, including malformed ones, are synthetic."""

from pyspark.sql import functions as F

from tests.results import apply_to_texts
from vacancylake.functions.replies import rejection_reason, reply_fields


def assert_field(spark, field_name, expected):
    def parse_field(value):
        return reply_fields(F.concat(F.lit(f'{{"{field_name}": '), value, F.lit("}")))[
            field_name
        ]

    assert apply_to_texts(spark, parse_field, expected) == expected


def test_reply_must_be_single_strict_json_object(spark):
    expected = {
        "{}": "usable",
        ' ```json\n{"skills": []}\n``` ': "usable",
        '{"other": [1, {"deep": null}], "seniority": "mid", "seniority": "lead"}': "usable",
        '{"skills": [{"name": "a", "name": "b"}]}': "usable",
        None: "call_failed",
        "```json\t```\r\n": "empty",
        "null": "not_object",
        "[{}]": "not_object",
        '"text"': "not_object",
        "12": "not_object",
        "{'skills': []}": "invalid_json",
        "{} {}": "invalid_json",
        "{}, {}": "invalid_json",
        "{}]": "invalid_json",
        '{"seniority":"lead"},{"_end_of_document":true}]} trailing prose': "invalid_json",
        '{},{"_end_of_document":"99914b932bd37a50b983c5e7c90ae93b"}]}': "invalid_json",
        "Sure: {}": "invalid_json",
        "{} Done.": "invalid_json",
        '{"skills": [': "invalid_json",
        '{"skills": [],}': "invalid_json",
        '{"salary_min": NaN}': "invalid_json",
        '{"skills": [Python], "salary_min": 1}': "invalid_json",
        '{"salary_min": 007}': "invalid_json",
        '{"other": "raw\nline break"}': "invalid_json",
        "```JSON\n{}```": "invalid_json",
    }

    def classify_reply(text):
        return F.when(reply_fields(text).isNotNull(), "usable").otherwise(
            rejection_reason(text)
        )

    assert apply_to_texts(spark, classify_reply, expected) == expected


def test_empty_object_parses_to_defaults(spark):
    assert apply_to_texts(spark, reply_fields, ["{}"])["{}"].asDict() == {
        "skills": [],
        "salary_min": None,
        "salary_max": None,
        "seniority": "unknown",
        "work_mode": "unknown",
        "experience_years": None,
        "sponsors_visa": False,
        "contract_type": "unknown",
    }


def test_numbers_round_half_away_from_zero_and_invalid_values_are_null(spark):
    valid_cases = {
        "45000.5": 45_001,
        '"45000.49"': 45_000,
        "-2.5": -3,
        "4.5e4": 45_000,
        "2147483647": 2**31 - 1,
    }
    invalid_values = [
        "0",
        "0.4",
        "2147483647.5",
        "1e400",
        '"45k"',
        '"45,000"',
        '"1e3"',
        '""',
        "true",
        "[1]",
        "null",
    ]
    assert_field(spark, "salary_min", valid_cases | dict.fromkeys(invalid_values))


def test_skills_keep_only_string_elements_unchanged(spark):
    expected = {
        '["a", 1, "1", null, ["b"], {}, " a", "a"]': ["a", "1", " a", "a"],
        '"a"': [],
        '"[\\"a\\"]"': [],
    }
    assert_field(spark, "skills", expected)


def test_categories_are_lowercased_or_default_to_unknown(spark):
    invalid_values = ['" senior"', '"null"', '["senior"]', "null", "3"]
    assert_field(
        spark,
        "seniority",
        {'"SENIOR"': "senior"} | dict.fromkeys(invalid_values, "unknown"),
    )


def test_visa_flag_requires_true_as_boolean_or_string(spark):
    expected = {
        "true": True,
        '"TrUe"': True,
        '"yes"': False,
        "1": False,
        "null": False,
        "false": False,
    }
    assert_field(spark, "sponsors_visa", expected)


def test_skills_parsing_tolerates_elements_with_duplicate_keys(spark):
    expected = {
        '["Go", {"a": 1, "a": 2}]': ["Go"],
        '[{"a": "x", "a": 2}, "=\\"C\\\\", 3, "", ["R"], null, "12"]': [
            '="C\\',
            "",
            "12",
        ],
        '{"a": "Go", "a": 2}': [],
    }
    assert_field(spark, "skills", expected)
