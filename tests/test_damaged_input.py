"""Fuzz tests comparing the parsers with plain Python on thousands of randomly corrupted synthetic documents."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from tests.results import apply_to_texts, collect_by_key, collect_ordered
from tests.rows import detail_response, make_table_df, posting, search_response, job_url
from vacancylake.functions.replies import rejection_reason, reply_fields
from vacancylake.plans.extraction import extract_with_rules
from vacancylake.plans.listings import get_earliest_descriptions
from vacancylake.schemas import CATEGORIES
from vacancylake.sources.responses import printed, explode_responses

JSON_FRAGMENTS = [
    *"{}[]\",:\\ \n\t.-+0e'/",
    "null",
    "true",
    "1",
    "[]",
    "{}",
    '"x"',
    "\\u0000",
    "\x00",
    "é",
    "\ufeff",
]
INVALID = object()


class RawJsonNumber(str):
    """A JSON number preserved as its original source text."""


def corrupt_documents(*documents, count=6_000):
    rng, texts = Random(8), set(documents)
    while len(texts) < count:
        text = rng.choice(documents)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randint(0, len(text))
            text = (
                text[:start]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[start + rng.choice([0, 0, 1, 1, 4, 12]) :]
            )
        texts.add(text)
    return sorted(texts)


def parsed(text):
    try:
        return json.loads(text, parse_int=RawJsonNumber, parse_float=RawJsonNumber)
    except ValueError:
        return INVALID


def to_nonzero_int(amount):
    rounded = amount.to_integral_value(ROUND_HALF_UP)
    return int(rounded) if rounded and -(2**31) <= rounded < 2**31 else None


def find_mismatches(actual, expected):
    return [
        (key, actual.get(key), expected.get(key))
        for key in actual | expected
        if actual.get(key) != expected.get(key)
    ]


def test_reply_parsing_matches_reference(spark):
    texts = corrupt_documents(
        '{"skills": ["Go", 1, ["x"]], "salary_min": 45000.5, "salary_max": "50000", "experience_years": 3}',
        '{"seniority": "Lead", "sponsors_visa": true, "work_mode": null, "other": {"a": [1.5e3]}}',
        '[{"skills": []}]',
        '"text"',
        "12.5",
    )

    def parse_number(value):
        is_number = (
            type(value) is RawJsonNumber
            or type(value) is str
            and re.fullmatch(r"[+-]?\d+(\.\d+)?", value)
        )
        return to_nonzero_int(Decimal(value)) if is_number else None

    def extract_fields(reply):
        skills = reply.get("skills")
        lowercased = {
            name: str(reply.get(name)).lower()
            for name in [*CATEGORIES, "sponsors_visa"]
        }
        return {
            "skills": (
                [skill for skill in skills if type(skill) is str]
                if type(skills) is list
                else []
            ),
            "sponsors_visa": lowercased["sponsors_visa"] == "true",
            **{
                name: parse_number(reply.get(name))
                for name in ("salary_min", "salary_max", "experience_years")
            },
            **{
                name: lowercased[name] if lowercased[name] in allowed else "unknown"
                for name, allowed in CATEGORIES.items()
            },
        }

    expected = {
        text: extract_fields(reply)
        for text in texts
        if type(reply := parsed(text)) is dict
    }
    actual = {
        text: row.asDict()
        for text, row in apply_to_texts(spark, reply_fields, texts).items()
        if row
    }
    assert find_mismatches(actual, expected) == []

    reasons = {
        text: "invalid_json" if parsed(text) is INVALID else "not_object"
        for text in texts - expected.keys()
    }
    reasons |= {text: "empty" for text in reasons if not text.strip(" \t\n")}
    assert (
        find_mismatches(apply_to_texts(spark, rejection_reason, reasons), reasons) == []
    )


def test_search_response_parsing_matches_reference(spark):
    bodies = corrupt_documents(
        '{"results": [{"jobId": 10, "minimumSalary": 4.50, "jobTitle": "A \\"b\\""}, {"jobId": null}], "total": 2}',
        '{"results": [1, "x", null, [], {"minimumSalary": 2e3}, {"jobId": 7}]}',
        '{"results": {"jobId": 1}}',
        '{"results": "", "next": null}',
    )
    keys = ["jobId", "minimumSalary", "jobTitle"]
    valid_documents = {
        response_id: document
        for response_id, body in enumerate(bodies)
        if type(document := parsed(body)) is dict
    }
    expected = {
        (bodies[response_id], position): [
            "None" if hit.get(key, "") is None else hit.get(key, "") for key in keys
        ]
        for response_id, document in valid_documents.items()
        if type(document.get("results")) is list
        for position, hit in enumerate(document["results"])
        if type(hit) is dict
    }

    responses = make_table_df(
        spark,
        "search_responses",
        [search_response(n, body=body) for n, body in enumerate(bodies)],
    )
    exploded_df = explode_responses(responses, numbers_as_written=True)
    accepted_ids = set(
        collect_ordered(exploded_df.filter("reason IS NULL"), "response_id")
    )
    assert [
        bodies[response_id] for response_id in accepted_ids ^ valid_documents.keys()
    ] == []

    hits = collect_ordered(
        exploded_df.filter("hit IS NOT NULL"),
        "response_id",
        "hit_position",
        *map(printed, keys),
    )
    actual = {
        (bodies[response_id], position): values
        for response_id, position, *values in hits
    }
    assert actual.keys() ^ expected.keys() == set()
    comparable_keys = [
        key
        for key, values in expected.items()
        if all(isinstance(value, str) for value in values)
    ]
    assert (
        find_mismatches(
            {key: actual[key] for key in comparable_keys},
            {key: expected[key] for key in comparable_keys},
        )
        == []
    )


def test_detail_response_parsing_matches_reference(spark):
    bodies = corrupt_documents(
        '{"jobId": 1, "jobDescription": "<p>A\\n\\"b\\" \\u00e9\\ud83d\\ude80</p>"}',
        count=3_000,
    )
    texts = {
        n: document.get("jobDescription")
        for n, document in enumerate(map(parsed, bodies))
        if type(document) is dict
    }
    cleaned = {
        n: text.replace("\x00", "") for n, text in texts.items() if type(text) is str
    }
    expected = {
        job_url(n): text.encode(errors="replace").decode()
        for n, text in cleaned.items()
        if text
    }

    responses = [
        detail_response(job_id, job_id, None, body=body)
        for job_id, body in enumerate(bodies)
    ]
    descriptions = get_earliest_descriptions(
        make_table_df(spark, "detail_responses", responses)
    )
    assert find_mismatches(collect_by_key(descriptions, "url", "offer"), expected) == []


def test_salary_and_experience_parsing_matches_reference(spark):
    rng = Random(9)
    tokens = [
        *"£££- –+,.kK",
        " - ",
        " to ",
        "0",
        "5",
        "12",
        "450",
        ",000",
        ".5",
        " years",
        " Years",
        "2147484",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(20_000)}
    texts |= set(
        corrupt_documents(
            "£45,000.50 to £50k", "10 to 12  years", "45000.0 - £1,500K", count=3_000
        )
    )
    amount_pattern = r"(\d+(?:,\d{3})*(?:\.\d+)?[kK]?)"

    def parse_amount(raw_amount):
        return to_nonzero_int(
            Decimal(re.sub("[,kK]", "", raw_amount))
            * (1_000 if raw_amount[-1] in "kK" else 1)
        )

    def parse_salary_and_experience(text):
        matches = [
            re.fullmatch(f"£?{amount_pattern}", part)
            for part in text.partition(" - ")[::2]
        ]
        bounds = [match and parse_amount(match[1]) for match in matches]
        if not any(bounds) and (
            range_match := re.search(
                f"£{amount_pattern} *(?:-|to) *£{amount_pattern}", text
            )
        ):
            bounds = map(parse_amount, range_match.groups())
        years_match = re.search(
            r"(?i)(?<!\d)(\d\d?)(?:\+| *(?:-|–|to) *\d\d?)? +years", text
        )
        return *bounds, years_match and int(years_match[1]) or None

    postings = [
        posting(posting_id, salary_raw=text, description=text)
        for posting_id, text in enumerate(texts)
    ]
    extracted_df = extract_with_rules(make_table_df(spark, "raw_jobs", postings))
    actual = collect_by_key(
        extracted_df, "description", "salary_min", "salary_max", "experience_years"
    )
    assert (
        find_mismatches(
            actual, {text: parse_salary_and_experience(text) for text in texts}
        )
        == []
    )
