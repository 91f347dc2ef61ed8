"""Tests for fetching bill pages. The site and its pages are mocked, so no network requests are made."""

import io
import socket
from collections import Counter
from email import message_from_string
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from levybook.plans.pages import SITE_URL_SETTING, make_live_lookup, live_bill_fetch
from levybook.sources.web import BillSite, fetch_pages
from tests.helpers import assert_same_rows, run_reference_query

URL = "https://bills.example/?parcel={parcel}"


def make_fake_opener():
    """Return a fake URL opener whose response depends on the parcel and, for 'busy', on the attempt count."""
    requested_parcels = []

    def opener(url, timeout):
        parcel = url.rpartition("=")[2]
        requested_parcels.append(parcel)
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        if parcel == "slow":
            raise TimeoutError(f"try {requested_parcels.count(parcel)}")
        if parcel == "gone" or (
            parcel == "busy" and requested_parcels.count(parcel) < 3
        ):
            status = 404 if parcel == "gone" else 503
            raise HTTPError(
                url,
                status,
                "",
                headers,
                io.BytesIO(b"try %d" % requested_parcels.count(parcel)),
            )
        return addinfourl(
            io.BytesIO(f"Peña {parcel} $1.50".encode("latin-1")), headers, url, 200
        )

    return opener


def test_fetch_returns_one_response_or_error_per_parcel(table):
    parcels_df = table(
        [[p] for p in ["1", "1", "a/b c", "busy", "gone", "slow", None]],
        "parcel_no string",
    )
    pages_df = fetch_pages(
        parcels_df, BillSite(URL, tasks=3, pause=0, opener=make_fake_opener())
    )
    expected = [
        ("1", 200, "Peña 1 $1.50", None),
        ("a/b c", 200, "Peña a%2Fb%20c $1.50", None),
        ("busy", 200, "Peña busy $1.50", None),
        ("gone", 404, "try 1", None),
        ("slow", None, None, "TimeoutError: try 3"),
    ]
    assert_same_rows(pages_df.drop("fetched_at"), expected)


def test_every_parcel_is_requested_when_host_is_unreachable(table):
    attempts = Counter()

    def opener(url, timeout):
        attempts[url] += 1
        raise URLError(socket.gaierror(f"{url[-1]} try {attempts[url]}"))

    site = BillSite(URL, tasks=1, connections=1, pause=0, opener=opener)
    pages_df = fetch_pages(
        table([[p] for p in "abcde"], "parcel_no string"), site
    ).select("parcel_no", "fetch_error")
    assert_same_rows(
        pages_df, [(p, f"URLError: <urlopen error {p} try 3>") for p in "abcde"]
    )


@pytest.mark.parametrize("failing_request", [0, 1])
def test_transient_dns_failure_does_not_drop_pages(spark, failing_request):
    fake_opener, requests = make_fake_opener(), []

    def opener(url, timeout):
        requests.append(url)
        if len(requests) == failing_request + 1:
            raise URLError(socket.gaierror("resolver down"))
        return fake_opener(url, timeout)

    site = BillSite(URL, tasks=8, connections=1, pause=0, opener=opener)
    pages_df = fetch_pages(
        spark.range(20_000).selectExpr("string(id) AS parcel_no"), site
    )
    assert_same_rows(
        pages_df.select("parcel_no", "http_status"),
        [(str(n), 200) for n in range(20_000)],
    )


def test_live_lookup_logs_fetches_with_unique_ids(spark, table, tmp_path):
    lookup_amounts = make_live_lookup(
        BillSite(URL, tasks=2, pause=0, opener=make_fake_opener()), f"{tmp_path}/log"
    )
    parcels_df = table([["1"], ["gone"]], "parcel_no string")
    for crawl_round in (1, 2):
        assert dict(lookup_amounts(parcels_df, crawl_round).collect()) == {
            "1": "1.50",
            "gone": None,
        }
    log = sorted(
        spark.read.parquet(f"{tmp_path}/log")
        .select("fetch_id", "crawl_round")
        .collect()
    )
    assert [row.crawl_round for row in log] == [1, 1, 2, 2] and len(
        {row.fetch_id for row in log}
    ) == 4


def test_live_fetch_requests_all_parcels_from_configured_site(
    spark, small_county, configure, tmp_path
):
    expected_amounts = {
        row["parcel_no"]: f"{row['row_id']}.25"
        for row in run_reference_query(small_county, "current_parcels")
    }
    for parcel_no, amount in expected_amounts.items():
        (tmp_path / f"{parcel_no}.html").write_text(f"<td>${amount}</td>")
    configure({SITE_URL_SETTING: f"{tmp_path.as_uri()}/{{parcel}}.html"})
    assert_same_rows(
        live_bill_fetch(spark, small_county).select("parcel_no", "amount"),
        expected_amounts.items(),
    )


def test_url_without_parcel_placeholder_is_rejected():
    with pytest.raises(ValueError):
        BillSite("https://bills.example/")
