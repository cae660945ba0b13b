"""Endpoints of the remote document store, and an HTTP client that runs on the executors."""

import json
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from threading import Lock
from typing import NamedTuple
from urllib.parse import quote, urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Request path templates, with placeholders for the item id and then the sheet name.
DESCRIPTOR_PATH = "items/%s"
SHEET_LIST_PATH = "items/%s/workbook/worksheets/"
PRICE_SHEET_PATH = "items/%s/workbook/worksheets/%s/usedRange"
LOOKUP_SHEET_PATH = "items/%s/workbook/worksheets/%s/usedRange/"

NO_RESPONSE = 0
_RETRYABLE_STATUSES = {NO_RESPONSE, 429, 500, 502, 503, 504}
_LOOKAHEAD_BYTES = 64 << 10


class Response(NamedTuple):
    status: int
    body: bytes = b""
    retry_after: float | None = None


def send_http(
    url: str, headers: Mapping[str, str], data: bytes | None = None
) -> Response:
    """Send a GET, or a POST if ``data`` is given. Redirects omit the Authorization header."""
    request = urllib.request.Request(url, data)
    for name, value in headers.items():
        add_header = (
            request.add_unredirected_header
            if name == "Authorization"
            else request.add_header
        )
        add_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=120) as response:
            return Response(response.status, response.read())
    except urllib.error.HTTPError as error:
        retry_after = error.headers.get("Retry-After", "")
        return Response(
            error.code,
            retry_after=float(retry_after) if retry_after.isdigit() else None,
        )
    except (OSError, HTTPException):
        return Response(NO_RESPONSE)


@dataclass(frozen=True)
class Store:
    """Document store settings: URLs, OAuth client credentials, concurrency limits and retries.

    At most ``tasks`` times ``requests_per_task`` requests are in flight at any time.
    """

    base_url: str
    token_url: str
    client_id: str
    client_secret: str = field(repr=False)
    scope: str = ""
    tasks: int = 8
    requests_per_task: int = 4
    attempts: int = 5
    backoff_seconds: float = 1.0
    send: Callable[..., Response] = send_http


def fetch_documents(store: Store, requests_df: DataFrame) -> DataFrame:
    """Fetch each row's ``path``, formatted with ``arguments``, and add ``status`` and ``body``."""
    return _fetch(store, requests_df, _Client.document, ["path", "arguments"])


def fetch_line_ranges(store: Store, requests_df: DataFrame) -> DataFrame:
    """Fetch bytes ``start`` to ``end`` of each row's ``link``, and add ``status`` and ``body``.

    The body holds the complete lines that begin in the range, so a file can be split across tasks.
    """
    return _fetch(store, requests_df, _Client.lines, ["link", "start", "end"])


class _Client:
    """A per-task HTTP client that authenticates on demand and retries transient failures."""

    def __init__(self, store: Store):
        self._store = store
        self._token: str | None = None
        self._signing_in = Lock()

    def document(self, path: str, arguments: list[str]) -> Response:
        formatted_path = path % tuple(
            quote(argument, safe="") for argument in arguments
        )
        url = f"{self._store.base_url.rstrip('/')}/{formatted_path}"
        token = self._valid_token()
        response = self._send(url, {"Authorization": f"Bearer {token}"})
        if response.status == HTTPStatus.UNAUTHORIZED:
            token = self._valid_token(expired=token)
            response = self._send(url, {"Authorization": f"Bearer {token}"})
        return response

    def lines(self, download_url: str, start: int, end: int) -> Response:
        """Read from the byte before ``start`` through the last line that begins before ``end``.

        The download URL is pre-authenticated and may point to any host, so no token is sent.
        """
        if not re.match("https?://", download_url):
            return Response(HTTPStatus.BAD_REQUEST)
        base_offset = max(start - 1, 0)
        content = b""
        last_newline = -1
        chunk_size = end - base_offset + _LOOKAHEAD_BYTES
        while last_newline < 0:
            offset = base_offset + len(content)
            response = self._send(
                download_url, {"Range": f"bytes={offset}-{offset + chunk_size - 1}"}
            )
            if response.status == HTTPStatus.REQUESTED_RANGE_NOT_SATISFIABLE:
                break
            if response.status not in (HTTPStatus.OK, HTTPStatus.PARTIAL_CONTENT):
                return response
            is_whole_file = response.status == HTTPStatus.OK
            content += response.body[offset:] if is_whole_file else response.body
            has_no_line_start = (
                start and content.find(b"\n", 0, end - 1 - base_offset) < 0
            )
            if has_no_line_start:
                return Response(HTTPStatus.OK)
            last_newline = content.find(b"\n", end - 1 - base_offset)
            if is_whole_file or len(response.body) < chunk_size:
                break
        if last_newline >= 0:
            content = content[: last_newline + 1]
        return Response(
            HTTPStatus.OK, content.partition(b"\n")[2] if start else content
        )

    def _valid_token(self, expired: str | None = None) -> str:
        with self._signing_in:
            if self._token in (None, expired):
                self._token = self._sign_in()
            return self._token

    def _sign_in(self) -> str:
        form = {
            "grant_type": "client_credentials",
            "client_id": self._store.client_id,
            "client_secret": self._store.client_secret,
            "scope": self._store.scope,
        }
        response = self._send(self._store.token_url, {}, urlencode(form).encode())
        if response.status != HTTPStatus.OK:
            raise PermissionError(
                f"signing in to the store failed with status {response.status}"
            )
        return json.loads(response.body)["access_token"]

    def _send(
        self, url: str, headers: Mapping[str, str], data: bytes | None = None
    ) -> Response:
        response = self._store.send(url, headers, data)
        for retry in range(self._store.attempts - 1):
            if response.status not in _RETRYABLE_STATUSES:
                break
            time.sleep(response.retry_after or self._store.backoff_seconds * 2**retry)
            response = self._store.send(url, headers, data)
        return response


def _fetch(
    store: Store,
    requests_df: DataFrame,
    request_fn: Callable[..., Response],
    columns: list[str],
) -> DataFrame:
    """Call ``request_fn`` with a client and the ``columns`` of each request."""
    # Response bodies are large, so limit how many are held in memory at once.
    chunk_size = 2 * store.requests_per_task

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send_request = partial(request_fn, _Client(store))
        with ThreadPoolExecutor(store.requests_per_task) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, chunk_size):
                    chunk = batch.slice(offset, chunk_size)
                    responses = list(
                        pool.map(
                            send_request, *chunk.select(columns).to_pydict().values()
                        )
                    )
                    statuses = pa.array(
                        [int(response.status) for response in responses], pa.int32()
                    )
                    bodies = pa.array(
                        [response.body for response in responses], pa.binary()
                    )
                    yield chunk.append_column("status", statuses).append_column(
                        "body", bodies
                    )

    # Pickle this module by value so that the package need not be installed on executors.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = f"{requests_df.schema.toDDL()}, status int, body binary"
    return requests_df.repartition(store.tasks).mapInArrow(fetch_batches, schema)
