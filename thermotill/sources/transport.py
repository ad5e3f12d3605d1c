"""Transports that send a DataFrame of HTTP requests or replay recorded responses.

A transport takes one row per request, with a `url` column, and returns each row exactly once with
`http_status`, `body` and `error` added. Failed requests are returned as rows rather than raising.
"""

from __future__ import annotations

import sys
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[DataFrame], DataFrame]
Response = tuple[int | None, str | None, str | None]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request and return its status, body and error. Never retries or raises."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return (
                response.status,
                response.read().decode("utf-8", errors="replace"),
                None,
            )
    except (OSError, HTTPException) as error:
        return None, None, f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class HttpTransport:
    """Sends the requests from the executors, at most `connections` at a time.

    The result is lazy and every action resends the requests, so materialize it before use.
    """

    timeout: float = 10
    connections: int = 8
    get: Callable[[str, float], Response] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        get, timeout = self.get, self.timeout

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            response_fields = {
                "http_status": pa.int32(),
                "body": pa.string(),
                "error": pa.string(),
            }
            for batch in batches:
                for row_index, url in enumerate(batch["url"].to_pylist()):
                    row = batch.slice(row_index, 1)
                    for (name, data_type), value in zip(
                        response_fields.items(), get(url, timeout)
                    ):
                        row = row.append_column(name, pa.array([value], data_type))
                    yield row

        schema = (
            f"{requests.schema.toDDL()}, http_status int, body string, error string"
        )
        return requests.repartition(self.connections).mapInArrow(send_requests, schema)


@dataclass(frozen=True)
class RecordedTransport:
    """Replays past runs by joining requests to recorded responses on `key`."""

    responses: DataFrame
    key: Sequence[str]

    def __call__(self, requests: DataFrame) -> DataFrame:
        recorded = self.responses.selectExpr(
            *self.key, "http_status", "body", "true AS _found"
        )
        return (
            requests.join(recorded.distinct(), list(self.key), "left")
            .withColumn("error", F.expr("IF(_found, NULL, 'no answer was recorded')"))
            .drop("_found")
        )
