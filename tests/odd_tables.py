"""Small edge-case tables with skewed data: one hot key accounts for about a third of the rows.

The malformed JSON, CSV and model replies are synthetic test data.
"""

from random import Random

from tests import rows
from tests.rows import timestamp_at

COMPANIES = [
    *["Acme Ltd"] * 6,
    *[
        " ACME LTD ",
        "Acme Limited",
        "Acme Ltd\t",
        "Acme\u00a0Ltd",
        "Élvan Data",
        "ÉLVAN DATA",
        "Élvan Dta plc",
    ],
    *[
        "O'Neil, Sons",
        'The "Best" Co',
        "Brightside Ltd",
        "rightside llp",
        "Gone plc",
        "",
        " ",
        None,
    ],
]
TITLES = [
    *["Data Engineer"] * 4,
    *[
        "DATA ENGINEER ",
        "Senior/Lead C++ Developer",
        "Mid-Level Analyst (Remote)",
        "Data\nEngineer",
        "🚀",
        "",
        None,
    ],
]
LOCATIONS = ["Leeds", "Leeds", "Leeds", " leeds", "York", "Zérem", "", None]
SALARY_FIELDS = [
    *[
        "45000.0 - 55000.0",
        "None - None",
        " - ",
        "450.5 - None",
        " - 60k",
        "£45,000 - £55,000",
        "Competitive",
    ],
    *["0 - 0", "99999999999 - 1", "1 - 2 - 3", "45,00 - 50", "70000", "", None],
]
SENTENCES = [
    *[
        "We use Python, SQL Server and C#.",
        "JavaScript/.NET and R&D",
        "<li>k8s</li><li>Power  BI</li>",
        "c++",
    ],
    *[
        "No visa sponsorship!",
        "Visas are welcome.",
        "We envisage growth.",
        "Skilled Worker route\nnot for all",
    ],
    *[
        "3-5 years of work",
        "10+ YEARS",
        "0 years",
        "123 years",
        "Pay is £40k to £50,500.50.",
        "£500 a day",
    ],
    *[
        "A permanent contract.",
        "contractor",
        "Work on site or remotely.",
        "hybrid",
        "Help junior staff",
        "é" * 1490,
    ],
]
SKILLS = [
    *["Python", "Python", "SQL", "SQL", "Spark"],
    *[
        " python ",
        "sql",
        "K8s",
        "Kubernetes",
        "Pythn",
        "C++",
        "Élan",
        "élan",
        "",
        " ",
        None,
    ],
]
SALARIES = [40_000, 40_001, 55_555, 60_000, 90_001, 450, 35, -3, 0, 2_000_000_000, None]
SENIORITIES = [
    "senior",
    "senior",
    "senior",
    "junior",
    "mid",
    "lead",
    "unknown",
    "Senior",
    "null",
    None,
]
WORK_MODES = ["remote", "remote", "hybrid", "onsite", "unknown", "on-site", "any", None]
CONTRACT_TYPES = [
    "permanent",
    "permanent",
    "contract",
    "temporary",
    "unknown",
    "Contract",
    None,
]
FLAGS = [True, False, False, None]

BAD_BODIES = [
    *[
        '{"results": [{"jobId": 7',
        "<html>busy</html>",
        "",
        None,
        "null",
        '[{"jobId": 7}]',
        "{}",
    ],
    *[
        '{"results": null}',
        '{"results": 5}',
        '{"results": []} and more',
        '{"results": [3, null, {"jobId": 990}]}',
    ],
]
REPLIES = [
    '{"skills": ["Python", 3, null, " SQL"], "salary_min": 45000.5, "salary_max": "50000", "seniority": "Senior"}',
    '```json\n{"skills": "Python", "sponsors_visa": "TRUE", "work_mode": "remote", "experience_years": -2.5}\n```',
    '{"salary_min": 0, "salary_max": 1e10, "experience_years": "five", "contract_type": "gig", "extra": {}}',
    *[
        '{"sponsors_visa": true, "skills": null}',
        "{}",
        "",
        "``` ```",
        "null",
        "[{}]",
        "{'skills': []}",
        None,
    ],
    *[
        'Here it is: {"skills": []}',
        '{"skills": []} Hope that helps!',
        '{"skills": ["Py',
    ],
]
REGISTER_RECORDS = [
    *["Acme Ltd,Leeds,,Worker (A rating),Skilled Worker"] * 5,
    *[
        "acme ltd ,Leeds,,Worker (B rating),Scale-up",
        "Élvan Data,York",
        '"O\'Neil, Sons","Up\r\nNorth",,A,B,surplus',
    ],
    *[
        '"The ""Best"" Co",C:\\,\\"x,A,Skilled Worker',
        ",Nameless,,A,B",
        " ,Blank,,A,B",
        "#1 Staff,,,,",
        "",
    ],
]
TERMS = {
    "python": "Python",
    "sql": "SQL",
    "sql server": "SQL Server",
    "c": "C",
    "c++": "C++",
    "c#": "C#",
    ".net": ".NET",
    "java": "Java",
    "r": "R",
    "k8s": "Kubernetes",
    "kubernetes": "Kubernetes",
    "power bi": "Power BI",
    "": "Nothing",
}


def make_edge_case_tables(seed=0):
    rng = Random(seed)
    return {
        "raw_jobs": [_random_posting(rng, row_id) for row_id in range(1, 241)],
        "processed_jobs": [_random_extraction(rng, row_id) for row_id in range(1, 301)],
        "sponsor_register": [_random_sponsor(rng, row_id) for row_id in range(1, 25)],
        "search_responses": _with_duplicates(
            rng, [_random_search_response(rng, row_id) for row_id in range(1, 61)]
        ),
        "detail_responses": _with_duplicates(
            rng, [_random_detail_response(rng, row_id) for row_id in range(1, 201)]
        ),
        "model_replies": _with_duplicates(
            rng, [_random_model_reply(rng, row_id) for row_id in range(1, 301)]
        ),
        "register_downloads": [
            rows.download(1, header_text="\ufeff" + rows.REGISTER_HEADER),
            rows.download(
                2, header_text='"Organisation Name",Route', fetched_at=timestamp_at(30)
            ),
            rows.download(3, http_status=503, header_text=None),
            rows.download(
                4,
                header_text="Town/City,Organisation Name",
                fetched_at=timestamp_at(30),
            ),
            rows.download(5, fetched_at=timestamp_at(60)),
            rows.download(6, http_status=206, fetched_at=timestamp_at(70)),
        ],
        "register_records": [
            record
            for download_id in range(1, 7)
            for record in rows.records(download_id, *rng.sample(REGISTER_RECORDS, 11))
        ],
        "skill_terms": rows.skill_term_rows(TERMS),
        "search_requests": [
            _random_saved_search(rng, row_id) for row_id in range(1, 31)
        ],
        "manual_postings": [
            _random_manual_posting(rng, row_id) for row_id in range(1, 91)
        ],
    }


def _random_manual_posting(rng, posting_id):
    url = rng.choice([None, None, "", " ", *[rows.job_url(_random_job_id(rng))] * 6])
    return _random_posting(rng, posting_id) | {
        "entry_id": 100 - posting_id,
        "entered_at": timestamp_at(rng.randint(0, 2)),
        "url": url,
    }


def _with_duplicates(rng, records):
    return records + rng.sample(records, len(records) // 5)


def _random_job_id(rng):
    """Return an existing or new job ID, skewed towards a single hot key."""
    return 250 if rng.random() < 1 / 3 else rng.randint(190, 280)


def _random_text(rng):
    return rng.choice(
        [
            "",
            " ",
            None,
            *[" ".join(rng.choices(SENTENCES, k=rng.choice([1, 4, 40])))] * 9,
        ]
    )


def _random_posting(rng, posting_id):
    return rows.posting(
        posting_id,
        title=rng.choice(TITLES),
        company=rng.choice(COMPANIES),
        location=rng.choice(LOCATIONS),
        salary_raw=rng.choice(SALARY_FIELDS),
        description=_random_text(rng),
        date_posted=rng.choice([timestamp_at().date(), timestamp_at(-1).date(), None]),
        url=rng.choice(
            [*[rows.job_url(posting_id)] * 18, rows.job_url(200), "www.example.com/job"]
        ),
        scraped_at=timestamp_at(
            rng.choice([0, 1, 2, 30, 32, 62, 63, 120]), hours=rng.choice([0, 0, 11])
        ),
        on_sponsor_register=rng.choice(FLAGS),
    )


def _random_extraction(rng, extraction_id):
    return rows.extraction(
        extraction_id,
        (
            7
            if rng.random() < 1 / 3
            else rng.choice([None, 9_999, *rng.sample(range(1, 200), 20)])
        ),
        skills=rng.choice([None, *[rng.choices(SKILLS, k=rng.randint(0, 7))] * 9]),
        salary_min=rng.choice(SALARIES),
        salary_max=rng.choice(SALARIES),
        seniority=rng.choice(SENIORITIES),
        work_mode=rng.choice(WORK_MODES),
        experience_years=rng.choice([3, 10, None]),
        processed_at=timestamp_at(
            rng.choice([-1, 1, 2, 3, 31, 64, 100]), hours=rng.choice([0, 0, 11])
        ),
        sponsors_visa=rng.choice(FLAGS),
        contract_type=rng.choice(CONTRACT_TYPES),
    )


def _random_sponsor(rng, sponsor_id):
    return rows.sponsor(
        sponsor_id,
        rng.choice(
            [
                "Acme Ltd",
                "Acme Ltd",
                "élvan data",
                "Brightside Limited",
                "o'neil, sons",
                " ",
                None,
            ]
        ),
        type_rating=rng.choice(["Worker (A rating)", "", None]),
        route=rng.choice(["Skilled Worker", "Skilled Worker", "Scale-up", "", None]),
    )


def _random_hit(rng):
    all_fields = {
        "jobId": _random_job_id(rng),
        "employerId": rng.choice([1, *rng.sample(range(2, 4000), 30)]),
        "jobTitle": rng.choice([*TITLES, "NUL\x00 inside"]),
        "employerName": rng.choice(COMPANIES),
        "locationName": rng.choice(LOCATIONS),
        "minimumSalary": rng.choice([50_000, 50_000.0, 12.5]),
        "maximumSalary": rng.choice([60_000.0, 60_000.0, 25_000_000.0]),
        "date": rng.choice(
            [
                "07/09/2026",
                "01/08/2026",
                "2026-08-15",
                "31/02/2026",
                "1/8/2026",
                "today",
            ]
        ),
    }
    sampled_fields = {
        key: value for key, value in all_fields.items() if rng.random() > 0.05
    }
    return {
        key: None if rng.random() < 0.05 else value
        for key, value in sampled_fields.items()
    }


def _random_search_response(rng, response_id):
    response = rows.search_response(
        response_id,
        *(_random_hit(rng) for _ in range(rng.randint(0, 8))),
        fetched_at=timestamp_at(rng.choice([130, 131, 133]), minutes=rng.randint(0, 2)),
        keyword=rng.choice(["data engineer", "AI engineer"]),
    )
    if response_id <= len(BAD_BODIES):
        return response | {"body": BAD_BODIES[response_id - 1]}
    return response | {"http_status": rng.choice([*[200] * 8, 500, None])}


def _random_detail_response(rng, call_id):
    text = rng.choice([_random_text(rng), _random_text(rng), "\x00", "🚀\x00" * 5_100])
    response = rows.detail_response(
        call_id,
        _random_job_id(rng),
        text,
        fetched_at=timestamp_at(130, minutes=rng.randint(0, 2)),
    )
    return response | rng.choice(
        [
            *[{}] * 7,
            {"http_status": 404},
            {"body": response["body"][:-3]},
            {"body": "{}"},
        ]
    )


def _random_model_reply(rng, reply_id):
    text = rng.choice(REPLIES)
    replied_at = timestamp_at(131, minutes=rng.randint(0, 2))
    failure = "timed out" if text is None else None
    return rows.model_reply(
        reply_id, _random_job_id(rng), text, replied_at=replied_at, failure=failure
    )


def _random_saved_search(rng, request_id):
    def sample_facet_values(values):
        return rng.choice([None, [], rng.sample(values, 3)])

    return rows.saved_search(
        request_id,
        saved_at=timestamp_at(rng.choice([-1, 30])),
        search_term=rng.choice(
            [None, "", "ENGINEER ", "c++", "élv", "(remote)", "o'neil", ".*"]
        ),
        sponsorship=rng.choice(["all", "register", "visa", "either", "whatever"]),
        seniorities=sample_facet_values(SENIORITIES),
        work_modes=sample_facet_values(WORK_MODES),
        contract_types=sample_facet_values(CONTRACT_TYPES),
    )
