"""Fetch feed files over HTTP or from storage. Executors stream them instead of loading whole files into memory."""

import io
import re
import time
import urllib.error
import urllib.request
from collections.abc import Mapping, Sequence
from functools import partial
from http.client import HTTPException
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewatch.operators.combine import union_all
from lodgewatch.sources.feeds import BLOCK_BYTES, HTTP_OK, unpack_with_opener

# Status code recorded when no HTTP response is received.
NO_RESPONSE_STATUS = 0
TIMEOUT_SECONDS = 120

# Transient failures: no response, rate limiting, and server or gateway errors.
RETRYABLE_STATUSES = (NO_RESPONSE_STATUS, 429, 500, 502, 503, 504)
RETRY_DELAYS_SECONDS = (5, 30)

_HTTP_PREFIXES = ("http://", "https://")


class _LengthCheckedBody(io.RawIOBase):
    """An HTTP response body that raises if it ends before its Content-Length, instead of silently truncating."""

    def __init__(self, response: BinaryIO):
        self._answer = response

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._answer.readinto(buffer)
        if not bytes_read and (bytes_remaining := getattr(self._answer, "length", 0)):
            raise ConnectionError(
                f"The connection closed {bytes_remaining} bytes before the end of the file."
            )
        return bytes_read

    def close(self) -> None:
        self._answer.close()
        super().close()


def http_open(url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[int, BinaryIO]:
    """Send a GET request and return its status and body stream. A failed request returns a status and an empty body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        return error.code, io.BytesIO()
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, io.BytesIO()
    return response.status or HTTP_OK, _LengthCheckedBody(response)


def http_open_with_retries(url: str, pauses: Sequence[float]) -> tuple[int, BinaryIO]:
    """Call `http_open`, retrying after each delay in `pauses` while the status is retryable."""
    status, body = http_open(url)
    for delay_seconds in pauses:
        if status not in RETRYABLE_STATUSES:
            break
        time.sleep(delay_seconds)
        status, body = http_open(url)
    return status, body


def http_get(url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[int, bytes | None]:
    """Return the status and full body of a small response. Request failures are reported by status, not raised."""
    status, body = http_open(url, timeout)
    try:
        with body:
            return status, body.read() or None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


def fetch_feed_blocks(
    spark: SparkSession,
    urls: Mapping[str, Sequence[str]],
    block_bytes: int = BLOCK_BYTES,
    pauses: Sequence[float] = RETRY_DELAYS_SECONDS,
) -> DataFrame:
    """Fetch each dataset's files as blocks in the `unpack` format. Materialize the result: every action refetches.

    Spark lists storage paths and globs, and Arrow file systems (local, HDFS, S3, GCS, Azure) read the files. An
    interrupted transfer fails its task, which Spark then retries. File IDs are negative to avoid collisions with
    those in a table of earlier downloads.
    """
    request_dfs = []
    for dataset, dataset_urls in urls.items():
        for index, url in enumerate(dataset_urls):
            file_id = F.expr(
                f"-1 - shiftrightunsigned(xxhash64(dataset, {index}, url), 1)"
            )
            request_dfs.append(
                _list_downloaded_files(spark, url)
                .withColumn("dataset", F.lit(dataset))
                .withColumn("file_id", file_id)
            )
    requests = union_all(request_dfs).withColumn("status_code", F.lit(HTTP_OK))
    return unpack_with_opener(partial(_open, pauses=pauses), requests, block_bytes)


def _list_downloaded_files(spark: SparkSession, url: str) -> DataFrame:
    if url.startswith(_HTTP_PREFIXES):
        return spark.range(1, numPartitions=1).select(
            F.lit(url).alias("url"), F.localtimestamp().alias("fetched_at")
        )
    binary_files = spark.read.format("binaryFile").load(url)
    return binary_files.selectExpr(
        "path AS url", "cast(modificationTime AS timestamp_ntz) AS fetched_at"
    )


def _open(
    file: dict[str, Any], pauses: Sequence[float]
) -> tuple[dict[str, Any], BinaryIO]:
    if file["url"].startswith(_HTTP_PREFIXES):
        status, body = http_open_with_retries(file["url"], pauses)
        return file | {"status_code": status}, body
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", quote(file["url"], safe=":/@"))
    )
    return file, filesystem.open_input_stream(path, compression=None)
