"""Language model clients that fetch replies from a hosted service or replay recorded ones."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.replies import reply_fields
from vacancylake.operators.ranking import with_new_ids
from vacancylake.operators.staging import split_into_chunks
from vacancylake.schemas import HTTP_OK
from vacancylake.sources.http import RequestExecutor
from vacancylake.sources.landing import LandingZone


class ModelClient(Protocol):
    """A source of replies for the model extractor."""

    def replies_to(self, prompts: DataFrame) -> DataFrame:
        """Return zero or more replies for each ``url`` and ``prompt``, in the ``model_replies`` schema."""


@dataclass(frozen=True)
class RecordedModelClient:
    """A client that serves previously recorded replies or the results of a batch submission."""

    replies: DataFrame

    def replies_to(self, prompts: DataFrame) -> DataFrame:
        return self.replies.join(prompts.select("url"), "url", "left_semi")


def build_bearer_auth_header(api_key: str) -> dict[str, str]:
    return {"Authorization": f"Bearer {api_key}"}


@dataclass(frozen=True)
class HostedModelClient:
    """A client that calls a chat-completions service at temperature 0.

    Prompts are sent in batches of about ``wave_size``, and each batch's replies and failures are written to
    the landing zone before the next starts. Postings that already have a usable reply are skipped to avoid
    paying twice, so a failed run loses at most one batch.
    """

    endpoint: str
    model: str
    http: RequestExecutor
    landing: LandingZone
    wave_size: int = 20_000

    def replies_to(self, prompts: DataFrame) -> DataFrame:
        self.landing.create()
        completed_urls = (
            self._landed(prompts)
            .groupBy("url")
            .agg(F.count(reply_fields(F.col("reply_text"))).alias("usable"))
            .filter(F.col("usable") > 0)
        )
        requests = prompts.join(completed_urls, "url", "left_anti").select(
            "url",
            F.lit(self.endpoint).alias("request_url"),
            self._payload().alias("payload"),
        )
        for batch in split_into_chunks(
            requests.dropDuplicates(["url"]), "url", self.wave_size
        ):
            replies = _parse_replies(self.http.call_each(batch))
            self.landing.add(
                "model_replies",
                with_new_ids(replies, self.landing.read("model_replies"), "reply_id"),
            )
        return self._landed(prompts)

    def _landed(self, prompts: DataFrame) -> DataFrame:
        return RecordedModelClient(self.landing.read("model_replies")).replies_to(
            prompts
        )

    def _payload(self) -> Column:
        message = F.struct(
            F.lit("user").alias("role"), F.col("prompt").alias("content")
        )
        return F.to_json(
            F.struct(
                F.lit(self.model).alias("model"),
                F.array(message).alias("messages"),
                F.lit(0).alias("temperature"),
            )
        )


def _parse_replies(responses: DataFrame) -> DataFrame:
    status = F.col("http_status")
    text = F.when(
        status == HTTP_OK, F.get_json_object("body", "$.choices[0].message.content")
    )
    failure = F.coalesce(
        "failure", F.format_string("no completion in an HTTP %d answer", status)
    )
    return responses.select(
        F.col("fetched_at").alias("replied_at"),
        "url",
        text.alias("reply_text"),
        F.when(text.isNull(), failure).alias("failure"),
    )
