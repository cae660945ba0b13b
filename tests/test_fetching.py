"""Tests for fetching from a fake store. All URLs, credentials, tokens and files are synthetic."""

import json
import re
import sys
import urllib.request
from dataclasses import dataclass, field
from email.message import Message
from io import BytesIO
from unittest.mock import Mock, patch
from urllib.parse import parse_qs
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from pricedock.plans.fetching import Fetcher
from pricedock.plans.loader import Loader
from pricedock.sources.landing import Landing, create_run_df
from pricedock.sources.store import (
    NO_RESPONSE,
    Response,
    Store,
    fetch_documents,
    fetch_line_ranges,
    send_http,
)
from tests.comparing import assert_same_rows, create_df, collect_rows
from tests.odd_tables import HEADER
from tests.small_landing import PREAMBLE, codes_by_type, at_hour

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOST = "https://store.example"


@dataclass
class FakeTransport:
    """In-memory HTTP transport. Each Spark task gets its own copy."""

    resources: dict[str, bytes]
    honours_ranges: bool = True
    refusals: list[int] = field(default_factory=list)
    n_sign_ins: int = 0

    def __call__(self, url: str, headers: dict, data: bytes | None = None) -> Response:
        path = url.removeprefix(f"{HOST}/")
        if path == "token":
            self.n_sign_ins += 1
            is_valid_secret = parse_qs(data.decode())["client_secret"] == [
                "made-up secret"
            ]
            token = json.dumps({"access_token": str(self.n_sign_ins)}).encode()
            return Response(200, token) if is_valid_secret else Response(401)
        expected_token = (
            f"Bearer {self.n_sign_ins}" if path.startswith("items/") else None
        )
        assert headers.get("Authorization") == expected_token
        if self.refusals:
            return Response(self.refusals.pop(0))
        if path not in self.resources:
            return Response(404)
        if "Range" not in headers or not self.honours_ranges:
            return Response(200, self.resources[path])
        first_byte, last_byte = map(int, re.findall("[0-9]+", headers["Range"]))
        chunk = self.resources[path][first_byte : last_byte + 1]
        return Response(206, chunk) if chunk else Response(416)


def create_store(transport: FakeTransport, secret: str = "made-up secret") -> Store:
    return Store(
        HOST,
        f"{HOST}/token",
        "made-up",
        secret,
        tasks=2,
        backoff_seconds=0,
        send=transport,
    )


def create_document_requests(spark, *item_ids: str):
    items_df = create_df(spark, zip(item_ids), "item_id string")
    return items_df.selectExpr("'items/%s' AS path", "array(item_id) AS arguments")


def sheet(*rows: list) -> bytes:
    return json.dumps({"values": rows, "text": rows}).encode()


def build_csv_responses(item_id: str, content: bytes, **overrides) -> dict[str, bytes]:
    descriptor = {
        "@drive.downloadUrl": f"{HOST}/get/{item_id}",
        "size": len(content),
        **overrides,
    }
    return {
        f"items/{item_id}": json.dumps(descriptor).encode(),
        f"get/{item_id}": content,
    }


def test_fetched_files_load_and_are_not_fetched_again(spark, tmp_path, warehouse):
    sheet_names = ["PricingDays", "SycodeToExclude", "Map 1/2"]
    sheets_path = "items/L/workbook/worksheets/"
    codes = [f"żółć {number:02}" for number in range(40)]
    resources = {
        sheets_path: json.dumps(
            {"value": [{"name": name} for name in sheet_names]}
        ).encode(),
        f"{sheets_path}PricingDays/usedRange/": sheet([1, 2, 3], ["1/31/2024"]),
        f"{sheets_path}SycodeToExclude/usedRange/": sheet([1, 2]),
        f"{sheets_path}Map%201%2F2/usedRange/": sheet([1, 2], ["A", "Ann"]),
        "items/W/workbook/worksheets/sheetname/usedRange": sheet(HEADER, ["A"]),
        **build_csv_responses("C", "\r\n".join([*PREAMBLE, *codes]).encode()),
        **build_csv_responses("D", "\r".join([*PREAMBLE, "B"]).encode(), size=None),
    }
    entries = ["lookup->L", "RMBS - post->W", "PriceDay1.csv->C", "PriceDay2.csv->D"]
    run_df = create_run_df(spark, json.dumps(entries), 1)
    fetcher = Fetcher(
        create_store(FakeTransport(resources)), str(tmp_path), range_bytes=50
    )

    assert collect_rows(fetcher.fetch(run_df).select("outcome")) == [("landed",)] * len(
        resources
    )
    assert fetcher.fetch(run_df).isEmpty()

    Loader(Landing.at(spark, str(tmp_path)), warehouse).apply(run_df)
    assert codes_by_type(warehouse.prices) == {
        "Day1": codes,
        "Day2": ["B"],
        "Post": ["A"],
    }
    assert collect_rows(warehouse.target("traders").read()) == [("A", "Ann")]


def test_load_manifest_resumes_interrupted_fetch_and_loads(spark, landed, warehouse):
    landed.lookup("L")
    item_ids = [f"C{number}" for number in range(6)]
    resources = {}
    for item_id in item_ids:
        resources |= build_csv_responses(
            item_id, "\n".join([*PREAMBLE, item_id]).encode()
        )
    manifest = json.dumps(
        ["lookup->L", *(f"{item_id} PriceDay1.csv->{item_id}" for item_id in item_ids)]
    )
    fetcher = Fetcher(
        create_store(FakeTransport(resources)),
        landed.folder,
        wave_bytes_per_task=200_000,
    )
    loader = Loader(landed.landing, warehouse, ["csv"], fetcher)
    batch_handlers = iter([fetcher._fetch_contents, Mock(side_effect=InterruptedError)])

    with patch.object(
        fetcher, "_fetch_contents", lambda links: next(batch_handlers)(links)
    ):
        with pytest.raises(InterruptedError):
            loader.load_manifest(manifest, 1, at_hour(1))
    assert 0 < landed.landing.csv_lines.count() < 5 * len(item_ids)
    loader.load_manifest(manifest, 1)

    assert landed.landing.csv_lines.count() == 5 * len(item_ids)
    assert codes_by_type(warehouse.prices) == {"Day1": item_ids}
    assert set(collect_rows(loader.journal.read().select("triggered_at"))) == {
        (at_hour(1),)
    }


def test_failed_or_incomplete_downloads_are_not_landed(spark, tmp_path):
    resources = {
        **build_csv_responses("latin", b"sound\n" * 20 + b"caf\xe9\n"),
        **build_csv_responses("cut", b"a\nb\n", size=500),
        **build_csv_responses(
            "local", b"", **{"@drive.downloadUrl": "file:///made/up"}
        ),
        "items/gone": build_csv_responses("gone", b"a")["items/gone"],
        "items/unlinked": b"{}",
    }
    item_ids = ["latin", "cut", "local", "gone", "unlinked", "unknown"]
    run_df = create_run_df(
        spark, json.dumps([f"Price{item_id}.csv->{item_id}" for item_id in item_ids]), 1
    )

    log_df = Fetcher(
        create_store(FakeTransport(resources)), str(tmp_path), range_bytes=50
    ).fetch(run_df)

    expected_outcomes = [
        "not_utf8",
        "wrong_size",
        "http_400",
        "http_404",
        "no_link",
        "http_404",
    ]
    failed_df = log_df.where("outcome != 'landed'").select("item_id", "outcome")
    assert_same_rows(failed_df, zip(item_ids, expected_outcomes))
    assert Landing.at(spark, str(tmp_path)).csv_lines.isEmpty()


@pytest.mark.parametrize("honours_ranges", [True, False])
def test_byte_ranges_of_any_size_reassemble_into_original_file(spark, honours_ranges):
    contents = {
        "short": b"a\r\n\n\nbb\nlast",
        "long": b"a\n" + b"x" * 200_000 + b"\nb\n",
    }
    sizes = {"short": range(1, 14), "long": [30_000, 200_002, 200_003]}
    ranges = [
        (f"{HOST}/{name}", start, start + size)
        for name, content in contents.items()
        for size in sizes[name]
        for start in range(0, len(content), size)
    ]
    requests_df = create_df(spark, ranges, "link string, start bigint, end bigint")

    chunks_df = fetch_line_ranges(
        create_store(FakeTransport(contents, honours_ranges)), requests_df
    )

    reassembled = {
        (f"{HOST}/{name}", size): b"" for name in contents for size in sizes[name]
    }
    for link, start, end, _, body in sorted(collect_rows(chunks_df)):
        assert not body or body.endswith((b"\n", b"last"))
        reassembled[link, end - start] += body
    assert reassembled == {
        (f"{HOST}/{n}", size): contents[n] for n in contents for size in sizes[n]
    }


@pytest.mark.parametrize(
    "refusals, status",
    [
        ([429, NO_RESPONSE, 503], 200),
        ([401], 200),
        ([401, 401], 401),
        ([503] * 5, 503),
        ([403], 403),
    ],
)
def test_retries_transient_errors_and_refreshes_expired_token(spark, refusals, status):
    store = create_store(FakeTransport({"items/a": b"{}"}, refusals=refusals))
    assert collect_rows(
        fetch_documents(store, create_document_requests(spark, "a")).select("status")
    ) == [(status,)]


def test_authentication_failure_aborts_fetch_without_leaking_secret(spark):
    store = create_store(FakeTransport({}), secret="wrong made-up secret")
    with pytest.raises(PythonException, match="signing in") as exc_info:
        fetch_documents(store, create_document_requests(spark, "a")).collect()
    assert "made-up secret" not in f"{exc_info.value} {store}"


def test_send_http_does_not_forward_token_on_cross_host_redirect(monkeypatch):
    class FakeHttpsHandler(urllib.request.BaseHandler):
        handler_order = 0

        def https_open(self, request):
            if request.host == "down.example":
                raise ConnectionResetError
            headers = Message()
            headers["Location"], headers["Retry-After"] = "https://other.example/", "7"
            status = {"moved.example": 302, "busy.example": 429}.get(request.host, 200)
            body = BytesIO(request.get_header("Authorization", "no token").encode())
            response = addinfourl(body, headers, request.full_url, status)
            response.msg = "made up"
            return response

    monkeypatch.setattr(
        urllib.request, "urlopen", urllib.request.build_opener(FakeHttpsHandler).open
    )
    hosts = "store", "moved", "busy", "down"

    assert [
        send_http(f"https://{host}.example/", {"Authorization": "abc"})
        for host in hosts
    ] == [
        Response(200, b"abc"),
        Response(200, b"no token"),
        Response(429, retry_after=7),
        Response(NO_RESPONSE),
    ]
