"""Job board API client for searches and full job descriptions."""

from __future__ import annotations

from base64 import b64encode
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.schemas import HTTP_OK
from vacancylake.sources.http import RequestExecutor

# Search parameters for the daily fetch.
KEYWORDS = (
    "data engineer",
    "AI engineer",
    "machine learning engineer",
    "data platform engineer",
    "analytics engineer",
)
SEARCH_LOCATION = "United Kingdom"
HITS_PER_SEARCH = 100


class JobBoardClient(Protocol):
    """Job board interface. Both methods return the input rows with ``fetched_at``, ``http_status`` and ``body``."""

    def search(self, searches: DataFrame) -> DataFrame:
        """Run a search for each ``keyword`` and ``search_location``. ``incomplete`` flags possibly truncated results."""

    def details(self, jobs: DataFrame) -> DataFrame:
        """Fetch the full text of each ``job_ref``."""


def build_basic_auth_header(api_key: str) -> dict[str, str]:
    """Build an HTTP Basic auth header with the API key as the username and an empty password."""
    return {"Authorization": "Basic " + b64encode(f"{api_key}:".encode()).decode()}


@dataclass(frozen=True)
class HttpJobBoardClient:
    """Client for the ``/search`` and ``/jobs/<id>`` endpoints under ``api_url``.

    A search fetches one page of ``hits_per_search`` hits. With ``all_pages``, it paginates while pages are full.
    """

    api_url: str
    http: RequestExecutor
    hits_per_search: int = HITS_PER_SEARCH
    all_pages: bool = False

    def search(self, searches: DataFrame) -> DataFrame:
        is_full_page = (
            F.json_array_length(F.get_json_object("body", "$.results"))
            >= self.hits_per_search
        )
        is_full_page = (is_full_page & (F.col("http_status") == HTTP_OK)).eqNullSafe(
            True
        )
        # Stop on a repeated page to avoid an infinite loop if the API ignores the offset.
        should_continue = (
            F.lit(self.all_pages)
            & is_full_page
            & (F.md5("body") != F.col("page_before"))
        )
        pages = []
        pending = searches.withColumn("page_before", F.lit(""))
        while True:
            offset_param = (
                f"&resultsToSkip={len(pages) * self.hits_per_search}" if pages else ""
            )
            path = F.format_string(
                f"search?keywords=%s&locationName=%s&resultsToTake={self.hits_per_search}{offset_param}",
                F.url_encode("keyword"),
                F.url_encode("search_location"),
            )
            responses = self._get(pending, path)
            pages.append(
                responses.withColumn(
                    "incomplete", is_full_page & ~should_continue
                ).drop("page_before")
            )
            remaining = materialize_with_metrics(
                responses.filter(should_continue).select(
                    *searches.columns, F.md5("body").alias("page_before")
                )
            )
            if not remaining.count:
                return reduce(DataFrame.unionByName, pages)
            pending = remaining.rows

    def details(self, jobs: DataFrame) -> DataFrame:
        return self._get(jobs, F.concat(F.lit("jobs/"), F.url_encode("job_ref")))

    def _get(self, df: DataFrame, path: Column) -> DataFrame:
        url = F.concat(F.lit(self.api_url.rstrip("/") + "/"), path)
        requests = df.withColumns(
            {"request_url": url, "payload": F.lit(None).cast("string")}
        )
        return self.http.call_each(requests).drop("failure")
