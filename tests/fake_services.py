"""Fake HTTP services that replace network calls and log requests to a file."""

import json
import sys
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

from pyspark import cloudpickle

# Pickle by value because the fakes run inside Spark tasks, which cannot import the test package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FakeService:
    """Return canned responses for the first key in ``answers`` found in the request URL or payload.

    Identical requests receive the responses in order, and the last response repeats indefinitely.
    Each response is a ``(status, body)`` tuple, or None to simulate a connection failure.
    """

    log: Path
    answers: dict

    def __call__(self, request, timeout):
        record = {
            "url": request.full_url,
            "payload": (request.data or b"").decode(),
            **dict(request.header_items()),
        }
        previous_calls = self.requests().count(record)
        with self.log.open("a") as log:
            log.write(json.dumps(record) + "\n")
        responses = next(
            values
            for key, values in self.answers.items()
            if key in record["url"] + record["payload"]
        )
        response = responses[min(previous_calls, len(responses) - 1)]
        if response is None:
            raise ConnectionResetError("no answer")
        return response[0], BytesIO(response[1].encode())

    def requests(self):
        return (
            [json.loads(line) for line in self.log.read_text().splitlines()]
            if self.log.exists()
            else []
        )


def completion(text):
    return 200, json.dumps({"choices": [{"message": {"content": text}}]})
