"""Fetch bill pages from the treasurer's website. Requests run on the executors."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from levybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

FETCH_SCHEMA = pa.schema(
    {
        "parcel_no": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "html": pa.string(),
        "fetch_error": pa.string(),
    }
)
RETRY_STATUSES = {429, 500, 502, 503, 504}
PAGES_PER_BATCH = 500


@dataclass(frozen=True)
class BillSite:
    """Endpoint, concurrency and retry settings. `url` must contain a `{parcel}` placeholder for the parcel number.

    Concurrent requests are capped at `tasks` * `connections`, regardless of cluster size. Requests with no response
    or a retryable status are tried up to `attempts` times in total, with a backoff that starts at `pause` seconds and
    doubles on each retry. `opener` works like `urllib.request.urlopen`; override it to add authentication.
    """

    url: str
    tasks: int = 24
    connections: int = 4
    timeout: float = 30.0
    attempts: int = 3
    pause: float = 1.0
    opener: Callable = urlopen

    def __post_init__(self) -> None:
        if "{parcel}" not in self.url:
            raise ValueError("the site's url needs a {parcel} placeholder")
        if self.attempts < 1:
            raise ValueError("every parcel needs at least one attempt")


def fetch_pages(parcels: DataFrame, site: BillSite) -> DataFrame:
    """Fetch the page for each distinct non-null `parcel_no`, returning one row per parcel with the response or error.

    Every action on the result resends the requests, so write it to storage once and read it back.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(site.connections) as pool:
            for batch in batches:
                yield from _fetch_with_retries(batch.column(0).to_pylist(), site, pool)

    distinct_parcels = parcels.select("parcel_no").dropna().distinct()
    schema = from_arrow_schema(FETCH_SCHEMA, prefer_timestamp_ntz=True)
    return distinct_parcels.repartition(site.tasks).mapInArrow(fetch_partition, schema)


def _fetch_with_retries(
    parcels: list[str], site: BillSite, pool: ThreadPoolExecutor
) -> Iterator[pa.RecordBatch]:
    for attempt in range(1, site.attempts + 1):
        failed = []
        for start in range(0, len(parcels), PAGES_PER_BATCH):
            results = list(
                pool.map(
                    partial(_fetch, site), parcels[start : start + PAGES_PER_BATCH]
                )
            )
            if attempt < site.attempts:
                failed += [
                    result["parcel_no"] for result in results if _is_retryable(result)
                ]
                results = [result for result in results if not _is_retryable(result)]
            yield pa.RecordBatch.from_pylist(results, FETCH_SCHEMA)
        if not failed:
            return
        parcels = failed
        time.sleep(site.pause * 2 ** (attempt - 1))


def _is_retryable(result: dict) -> bool:
    return "fetch_error" in result or result["http_status"] in RETRY_STATUSES


def _fetch(site: BillSite, parcel_no: str) -> dict:
    try:
        result = _download(
            site, site.url.replace("{parcel}", quote(parcel_no, safe=""))
        )
    except Exception as error:
        result = {"fetch_error": f"{type(error).__name__}: {error}"}
    return {
        "parcel_no": parcel_no,
        "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        **result,
    }


def _download(site: BillSite, url: str) -> dict:
    try:
        response = site.opener(url, timeout=site.timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        charset = response.headers.get_content_charset() or "utf-8"
        # Responses from file: URLs have no status code.
        return {
            "http_status": response.status or 200,
            "html": response.read().decode(charset, errors="replace"),
        }
