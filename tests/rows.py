"""Factories for input rows. All postings, responses and model replies in the tests are synthetic."""

import json
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vacancylake.schemas import TABLE_SCHEMAS

REGISTER_HEADER = "Organisation Name,Town/City,County,Type & Rating,Route"


def timestamp_at(days=0, **offsets):
    """Return a timestamp offset from Monday 2026-09-07, 13:00."""
    return datetime(2026, 9, 7, 13) + timedelta(days=days, **offsets)


def job_url(job):
    return f"https://jobs.example.com/{job}"


def posting(number, **values):
    return {
        "id": number,
        "title": "Data Engineer",
        "company": "Acme Ltd",
        "location": "Leeds",
        "salary_raw": "40000.0 - 50000.0",
        "description": "text",
        "date_posted": timestamp_at().date(),
        "source": "board",
        "url": job_url(number),
        "scraped_at": timestamp_at(),
        "on_sponsor_register": False,
    } | values


def extraction(number, raw_job_id, **values):
    return {
        "id": number,
        "raw_job_id": raw_job_id,
        "skills": ["Python"],
        "salary_min": 40_000,
        "salary_max": 50_000,
        "seniority": "mid",
        "work_mode": "remote",
        "experience_years": None,
        "processed_at": timestamp_at(hours=1),
        "sponsors_visa": False,
        "contract_type": "permanent",
    } | values


def sponsor(number, organisation, **values):
    licence = {"type_rating": "Worker (A rating)", "route": "Skilled Worker"}
    return (
        {"id": number, "organisation": organisation, "updated_at": timestamp_at(-30)}
        | licence
        | values
    )


def hit(job, **values):
    return {
        "jobId": job,
        "jobTitle": "Data Engineer",
        "employerName": "Acme Ltd",
        "locationName": "Leeds",
    } | values


def search_response(number, *hits, **values):
    return {
        "response_id": number,
        "fetched_at": timestamp_at(minutes=number),
        "keyword": "data engineer",
        "search_location": "United Kingdom",
        "http_status": 200,
        "body": json.dumps({"results": hits}),
    } | values


def detail_response(number, job, description, **values):
    return {
        "call_id": number,
        "fetched_at": timestamp_at(minutes=number),
        "job_ref": str(job),
        "http_status": 200,
        "body": json.dumps({"jobId": job, "jobDescription": description}),
    } | values


def model_reply(number, job, text, **values):
    return {
        "reply_id": number,
        "replied_at": timestamp_at(minutes=number),
        "url": job_url(job),
        "reply_text": text,
    } | values


def download(number, **values):
    return {
        "download_id": number,
        "fetched_at": timestamp_at(number),
        "http_status": 200,
        "header_text": REGISTER_HEADER,
    } | values


def records(download_id, *texts):
    return [
        {
            "record_id": download_id * 1000 + index,
            "download_id": download_id,
            "record_text": text,
        }
        for index, text in enumerate(texts)
    ]


def saved_search(number, **values):
    return {
        "request_id": number,
        "saved_at": timestamp_at(-1),
        "sponsorship": "all",
    } | values


def skill_term_rows(skill_by_term):
    return [{"term": term, "skill": skill} for term, skill in skill_by_term.items()]


def make_table_df(spark, table, rows):
    """Create a DataFrame from rows using the table's declared schema. Missing values are null."""
    return spark.createDataFrame(
        _to_arrow_table(table, rows), StructType.fromDDL(TABLE_SCHEMAS[table])
    )


def write_landing_files(folder, **rows_by_table):
    """Add a Parquet file to each named table in a folder."""
    for table, rows in rows_by_table.items():
        path = Path(folder, f"{table}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def append_to_warehouse(warehouse, **rows_by_table):
    """Append rows to each named base table."""
    for table, rows in rows_by_table.items():
        warehouse.base_table(table).append(
            make_table_df(warehouse.spark, table, rows).coalesce(1)
        )


def _to_arrow_table(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )
