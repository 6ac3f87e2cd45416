"""Tests for live ingestion, using mock HTTP responses in place of a socket."""

import io
import time
import urllib.request
from collections import Counter
from http.client import HTTPResponse
from types import SimpleNamespace

import pytest

from filewharf.operators.loader import Loader
from filewharf.plans.ingest import ingest_from_live_host, load_folder
from filewharf.sources.http_host import HttpClient, web_opener
from filewharf.sources.output import Output
from tests.support.compare import assert_rows_equal, read_files_recursively
from tests.support.tables import (
    API_URL,
    VOLUME_PATH,
    file_entry,
    file_url,
    folder_url,
    make_listing_row,
    make_request_row,
)


def build_raw_response(body, status=200, length=None, header=""):
    head = f"HTTP/1.1 {status} -\r\n{header}Content-Length: {len(body) if length is None else length}\r\n\r\n"
    return head.encode() + body


def make_mock_client(responses_by_url, log_path, delay=0.0):
    """Return a client that replays each URL's raw responses in order, with None simulating a timeout.

    Every request is logged with its start and end time.
    """

    def build_opener():
        attempts = Counter()

        class MockHandler(urllib.request.BaseHandler):
            handler_order = 0

            def https_open(self, request):
                start_time = time.monotonic()
                time.sleep(delay)
                with open(log_path, "a") as log_file:
                    log_file.write(
                        f"{request.full_url} {start_time} {time.monotonic()}\n"
                    )
                attempts[request.full_url] += 1
                raw_response = responses_by_url[request.full_url][
                    attempts[request.full_url] - 1
                ]
                if raw_response is None:
                    raise TimeoutError
                response = HTTPResponse(
                    SimpleNamespace(makefile=lambda _: io.BytesIO(raw_response))
                )
                response.begin()
                return response

        opener = web_opener()
        opener.add_handler(MockHandler())
        return opener

    return HttpClient(first_pause_seconds=0, build_opener=build_opener)


def make_listing_responses(entries):
    return {
        folder_url("/a"): [
            build_raw_response(make_listing_row(1, "/a", entries)["body"].encode())
        ]
    }


def test_handles_retries_http_errors_truncated_transfers_and_local_urls(
    spark, make_tables, tmp_path
):
    private_file = tmp_path / "private"
    private_file.write_bytes(b"not for loading")
    large_content = bytes(range(256)) * 12_000
    responses_by_name = {
        "large": [build_raw_response(large_content)],
        "empty": [build_raw_response(b"")],
        "a%20b%E3%81%82": [build_raw_response(b"spaced")],
        "flaky": [
            None,
            build_raw_response(b"slow down", 429),
            build_raw_response(b"at last"),
        ],
        "gone": [build_raw_response(b"Not Found", 404)],
        "cut": [build_raw_response(b"half", length=8)] * 3,
        "moved": [
            build_raw_response(b"", 302, header=f"Location: {file_url('target')}\r\n")
        ],
        "target": [build_raw_response(b"followed")],
        "lure": [
            build_raw_response(
                b"", 302, header=f"Location: {private_file.as_uri()}\r\n"
            )
        ]
        * 3,
    }
    entries = [
        file_entry(name)
        for name in (
            "large",
            "large",
            "empty",
            "a bあ",
            "flaky",
            "moved",
            "gone",
            "cut",
            "lure",
        )
    ]
    responses_by_url = {
        file_url(name): responses for name, responses in responses_by_name.items()
    }
    responses_by_url |= make_listing_responses(
        [*entries, {"download_url": private_file.as_uri()}]
    )
    responses_by_url |= {
        folder_url("/b"): [build_raw_response(b'{"message": "wait"}', 403)]
    }

    tables = make_tables(
        load_requests=[
            make_request_row(1, 1, "/a"),
            make_request_row(2, 2, "a"),
            make_request_row(3, 2, "b"),
        ]
    )
    client = make_mock_client(responses_by_url, tmp_path / "log")
    ingest_from_live_host(
        spark,
        tables,
        tmp_path / "out",
        tmp_path / "root",
        api_url=API_URL,
        client=client,
    )

    expected = {
        "large": large_content,
        "empty": b"",
        "a bあ": b"spaced",
        "flaky": b"at last",
        "moved": b"followed",
    }
    assert read_files_recursively(tmp_path / "root") == {
        f"{VOLUME_PATH}/pdf/{name}": content for name, content in expected.items()
    }
    request_counts = Counter(
        line.split()[0] for line in (tmp_path / "log").read_text().splitlines()
    )
    assert request_counts == {
        url: len(responses) for url, responses in responses_by_url.items()
    }

    loader = Loader(Output(spark, tmp_path / "out"))
    bad_listings_df = loader.bad_listings.read().select(
        "request_id", "http_status", "outcome", "body"
    )
    assert_rows_equal(bad_listings_df, [(3, 403, "not_array", '{"message": "wait"}')])
    assert_rows_equal(
        loader.downloads.read()
        .filter("status = 'failed' AND request_id = 1")
        .select("pos", "reason", "http_status"),
        [
            (6, "http_error", 404),
            (7, "transfer_error", 200),
            (8, "transfer_error", 302),
            (9, "no_response", None),
        ],
    )


def test_concurrency_is_limited_to_max_transfers(spark, make_tables, tmp_path):
    names = [f"file{n}" for n in range(40)]
    responses_by_url = {
        file_url(name): [build_raw_response(b"x")] for name in names
    } | make_listing_responses([file_entry(name) for name in names])
    client = make_mock_client(responses_by_url, tmp_path / "log", delay=0.05)
    receipts_df = ingest_from_live_host(
        spark,
        make_tables(load_requests=[make_request_row(1, 1, "/a")]),
        max_transfers=2,
        api_url=API_URL,
        client=client,
    )
    assert receipts_df.count() == len(names)

    intervals = [
        tuple(map(float, line.split()[1:]))
        for line in (tmp_path / "log").read_text().splitlines()
    ]
    assert (
        max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 2
    )


def test_rerunning_a_request_downloads_latest_content(spark, make_tables, tmp_path):
    tables = make_tables(load_requests=[make_request_row(1, 1, "/a")])
    for content in (b"first", b"second"):
        client = make_mock_client(
            {file_url("f"): [build_raw_response(content)]}
            | make_listing_responses([file_entry("f")]),
            tmp_path / "log",
        )
        receipts_df = ingest_from_live_host(
            spark, tables, tmp_path, api_url=API_URL, client=client
        )
        assert read_files_recursively(tmp_path / "storage") == {
            f"{VOLUME_PATH}/pdf/f": content
        }
        assert_rows_equal(receipts_df.select("length"), [(len(content),)])


def test_storage_error_is_raised_instead_of_reported_as_transfer_error(tmp_path):
    def raise_disk_full(_):
        raise OSError("No space left")

    client = make_mock_client(
        {file_url("a"): [build_raw_response(b"x")]}, tmp_path / "log"
    )
    with pytest.raises(OSError, match="No space left"):
        client.get(client.build_opener(), file_url("a"), raise_disk_full)


def test_load_folder_stores_files_and_overwrites_them_on_rerun(spark, tmp_path):
    for content, entries in (b"first", [1, file_entry("f")]), (
        b"second",
        [file_entry("f")],
    ):
        client = make_mock_client(
            {file_url("f"): [build_raw_response(content)]}
            | make_listing_responses(entries),
            tmp_path / "log",
        )
        receipts_df = load_folder(
            spark,
            f"{VOLUME_PATH}/csv/",
            "team",
            "data",
            "a",
            tmp_path,
            api_url=API_URL,
            client=client,
        )
        assert_rows_equal(
            receipts_df.select("dest_path", "length"),
            [(f"{VOLUME_PATH}/csv/f", len(content))],
        )
        assert read_files_recursively(tmp_path / "storage") == {
            f"{VOLUME_PATH}/csv/f": content
        }
