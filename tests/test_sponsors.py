import csv
import io
from collections import Counter
from random import Random

import pytest

from tests.results import collect_unordered, collect_by_key, collect_ordered
from tests.rows import (
    REGISTER_HEADER,
    timestamp_at,
    download,
    extraction,
    make_table_df,
    write_landing_files,
    posting,
    records,
    sponsor,
    append_to_warehouse,
)
from vacancylake.jobs.harvest import land_register_file
from vacancylake.jobs.register_history import update_register_history
from vacancylake.jobs.sponsors import (
    flag_sponsors,
    refresh_register,
    sync_sponsor_flags,
)
from vacancylake.plans.sponsors import (
    sponsor_near_matches,
    sponsor_status_as_of,
    visa_shortlist,
)
from vacancylake.sources.register import COLUMN_HEADERS, list_snapshots
from vacancylake.sources.warehouse import Warehouse


def make_csv_edge_case_entries():
    """Generate synthetic register entries from characters that CSV parsers often mishandle."""
    rng = Random(2)
    fragments = ["a", "é", ",", '"', "\\", " ", "\t", "\n", "\r\n", "#", "'", "null"]
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in COLUMN_HEADERS
        )
        for _ in range(600)
    ]


def as_csv(entry):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(entry)
    return buffer.getvalue().removesuffix("\r\n")


def test_register_records_round_trip(landing, warehouse):
    entries = make_csv_edge_case_entries()
    write_landing_files(
        landing.folder,
        register_downloads=[download(1)],
        register_records=records(1, *map(as_csv, entries)),
    )
    assert collect_unordered(
        refresh_register(landing, warehouse).rows, *COLUMN_HEADERS
    ) == Counter(entry for entry in entries if entry[0])


def test_register_csv_file_round_trips(landing, warehouse, tmp_path):
    entries = make_csv_edge_case_entries()
    path = tmp_path / "register.csv"
    path.write_bytes(
        "".join(
            f"{line}\r\n" for line in [REGISTER_HEADER, *map(as_csv, entries)]
        ).encode("utf-8-sig")
    )
    land_register_file(landing, str(path), timestamp_at())
    assert collect_unordered(
        refresh_register(landing, warehouse).rows, *COLUMN_HEADERS
    ) == Counter(entry for entry in entries if entry[0])


def test_refresh_overwrites_register_using_latest_successful_download_and_its_header(
    landing, warehouse
):
    append_to_warehouse(warehouse, sponsor_register=[sponsor(1, "Stored")])
    write_landing_files(
        landing.folder,
        register_downloads=[
            download(1),
            download(2, header_text="\ufeffRoute,Notes,Organisation Name,County"),
            download(3, http_status=206),
        ],
        register_records=[
            *records(1, "Older"),
            *records(
                2,
                "R,n,Short",
                "R,n,Long,C,surplus",
                "R,n,Long,C",
                "R,n,,Nameless",
                ",, ",
            ),
            *records(3, "Partial"),
        ],
    )
    register_df = refresh_register(landing, warehouse).rows
    assert sorted(
        collect_by_key(register_df, "id", *COLUMN_HEADERS, "updated_at").values()
    ) == [
        (" ", "", "", "", "", timestamp_at(2)),
        ("Long", "", "C", "", "R", timestamp_at(2)),
        ("Long", "", "C", "", "R", timestamp_at(2)),
        ("Short", "", "", "", "R", timestamp_at(2)),
    ]


def test_sync_sponsor_flags_uses_existing_register_after_failed_download(
    landing, warehouse
):
    companies = [
        " ÉLVAN LTD ",
        "Élvan Limited",
        "Élvan Ltd\t",
        "Élvan\u00a0Ltd",
        "",
        None,
    ]
    postings = [
        posting(job_id, company=name, on_sponsor_register=None)
        for job_id, name in enumerate(companies)
    ]
    register = [
        sponsor(1, "Élvan Ltd"),
        sponsor(2, "élvan ltd"),
        sponsor(3, "  "),
        sponsor(4, None),
    ]
    delisted_posting = posting(6, company="Delisted", on_sponsor_register=True)
    append_to_warehouse(
        warehouse, raw_jobs=[*postings, delisted_posting], sponsor_register=register
    )
    write_landing_files(
        landing.folder, register_downloads=[download(1, http_status=503)]
    )

    refresh_result, flag_result = sync_sponsor_flags(landing, warehouse)
    assert (
        refresh_result.failed,
        refresh_result.rows.count(),
        flag_result.written,
    ) == (1, 4, 2)
    assert flag_sponsors(warehouse).written == 0
    flags = collect_by_key(warehouse.raw_jobs.read(), "id", "on_sponsor_register")
    assert flags == {0: True, 1: None, 2: None, 3: None, 4: True, 5: None, 6: True}


def test_flag_sponsors_adds_missing_flag_column(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    postings_df = make_table_df(
        spark, "raw_jobs", [posting(1), posting(2, company="Other")]
    )
    warehouse.table("raw_jobs").replace(postings_df.drop("on_sponsor_register"))
    append_to_warehouse(warehouse, sponsor_register=[sponsor(1, "Acme Ltd")])
    flag_sponsors(warehouse)
    assert collect_by_key(warehouse.raw_jobs.read(), "id", "on_sponsor_register") == {
        1: True,
        2: False,
    }


@pytest.mark.parametrize(
    "arrivals", [[[1, 2, 3, 4], []], [[1], [2], [3, 4]], [[1, 3, 4], [2]]], ids=str
)
def test_register_history_is_independent_of_snapshot_arrival_order(
    landing, warehouse, arrivals
):
    sponsors_by_download = {
        1: ["Stays", "Returns"],
        2: ["STAYS ", "Visits"],
        3: ["Stays", "Returns", "Returns"],
        4: ["Stays"],
    }
    for download_ids in arrivals:
        batch_records = [
            record
            for download_id in download_ids
            for record in records(download_id, *sponsors_by_download[download_id])
        ]
        write_landing_files(
            landing.folder,
            register_downloads=map(download, download_ids),
            register_records=batch_records,
        )
        history_df = update_register_history(landing, warehouse)
    assert sorted(collect_ordered(history_df)) == [
        ("returns", 1, timestamp_at(1), timestamp_at(2)),
        ("returns", 2, timestamp_at(3), timestamp_at(4)),
        ("stays", 1, timestamp_at(1), None),
        ("visits", 1, timestamp_at(2), timestamp_at(3)),
    ]


def test_sponsor_status_uses_latest_snapshot_as_of_scrape_time_with_microsecond_precision(
    spark,
):
    downloads = [
        download(100 + day, fetched_at=timestamp_at(day, microseconds=7))
        for day in range(37)
    ]
    scrape_times = {
        (day, offset): timestamp_at(day, microseconds=6 + offset)
        for day in range(37)
        for offset in (0, 1)
    }
    postings = [
        posting(2 * day + offset, scraped_at=scraped_at)
        for (day, offset), scraped_at in scrape_times.items()
    ]
    status_df = sponsor_status_as_of(
        make_table_df(spark, "raw_jobs", postings),
        make_table_df(spark, "register_records", []),
        list_snapshots(make_table_df(spark, "register_downloads", downloads)),
    )
    expected = {2 * day + offset: 99 + day + offset for day, offset in scrape_times} | {
        0: None
    }
    assert collect_by_key(status_df, "id", "download_id") == expected


def test_near_matches_ignore_legal_suffix_and_allow_edit_distance_one(spark):
    companies = [
        "Brightside plc",
        "rightside",
        "Brihgtside",
        "Brightside Ltd",
        "Acmee",
        "Brightside plc",
    ]
    postings_df = make_table_df(
        spark,
        "raw_jobs",
        [posting(job_id, company=name) for job_id, name in enumerate(companies)],
    )
    register_df = make_table_df(
        spark,
        "sponsor_register",
        [sponsor(1, "Brightside Ltd"), sponsor(2, "Acme Ltd.")],
    )
    assert sorted(collect_ordered(sponsor_near_matches(postings_df, register_df))) == [
        ("brightside plc", "brightside ltd", 0, 2),
        ("rightside", "brightside ltd", 1, 1),
    ]


def test_visa_shortlist_requires_eligible_route_minimum_salary_and_no_refusal(spark):
    postings = [
        posting(1, description="We sponsor visas."),
        posting(2, description=None),
        posting(3, description="filler. " * 500 + "No sponsorship."),
        posting(4, company="Other Route"),
        posting(5),
    ]
    extractions = [
        *(extraction(job_id, job_id) for job_id in (1, 3, 4)),
        extraction(2, 2, salary_min=300, salary_max=300),
        extraction(5, 5, salary_max=41_000),
    ]
    register = [
        sponsor(1, "Acme Ltd"),
        sponsor(2, "ACME LTD"),
        sponsor(3, "Other Route", route="Scale-up"),
    ]
    shortlist_df = visa_shortlist(
        make_table_df(spark, "raw_jobs", postings),
        make_table_df(spark, "processed_jobs", extractions),
        make_table_df(spark, "sponsor_register", register),
    )
    assert collect_by_key(shortlist_df, "id", "yearly_pay", "stance") == {
        1: (45_000, "mentioned"),
        2: (66_000, "silent"),
    }
