"""Fetch the files listed in manifests from the document store into the landing area.

Each item is requested once, regardless of how many runs reference it, and is skipped once landed.
Failed downloads are not landed, so the next fetch retries them. Requests run in bounded batches,
each landed before the next starts, so little work is lost when a task or a fetch fails.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.csv_text import decode_utf8, split_lines
from pricedock.functions.json_values import get_string_field
from pricedock.layout import CSV, LOOKUP, PRICE_SHEET, WORKBOOK
from pricedock.operators.cleaning import union_all
from pricedock.operators.downloads import DOWNLOAD_URL_FIELD
from pricedock.operators.joins import JoinSide
from pricedock.operators.manifests import select_lookup_files, manifest_files
from pricedock.operators.sheets import SHEET_KEY, build_sheet_catalog
from pricedock.session import checkpoint
from pricedock.sources.landing import (
    append_landed,
    read_landed_or_empty,
    filter_not_landed,
)
from pricedock.sources.store import (
    DESCRIPTOR_PATH,
    LOOKUP_SHEET_PATH,
    PRICE_SHEET_PATH,
    SHEET_LIST_PATH,
    Store,
    fetch_documents,
    fetch_line_ranges,
)

RANGE_BYTES = 8 << 20
BATCH_BYTES_PER_TASK = 256 << 20
# Default and minimum size estimate per request when sizing batches.
_DEFAULT_SIZE_BYTES = 128 << 10
# A file whose descriptor has no size is requested as a single range.
_UNBOUNDED_RANGE_END = 1 << 62

_OUTCOME_EXPR = "if(status = 200, 'landed', 'http_' || status)"


def build_fetch_paths(files: DataFrame, sheet_lists: DataFrame) -> DataFrame:
    """Build the request paths for each manifest file, based on the available sheet lists."""
    initial_paths = files.where("is_read").selectExpr(
        "run_id",
        "file_name",
        f"""CASE route
                WHEN '{CSV}' THEN printf('{DESCRIPTOR_PATH}', item_id)
                WHEN '{WORKBOOK}' THEN printf('{PRICE_SHEET_PATH}', item_id, '{PRICE_SHEET}')
                ELSE printf('{SHEET_LIST_PATH}', item_id)
            END AS request_path""",
    )
    sheet_paths = (
        select_lookup_files(files)
        .join(_get_sheet_keys(sheet_lists), "item_id")
        .selectExpr(
            "run_id", "file_name", f"printf('{LOOKUP_SHEET_PATH}', item_id, sheet_name)"
        )
    )
    return initial_paths.union(sheet_paths)


class Fetcher:
    """Downloads run files from a ``store`` into the landing area at ``folder``."""

    def __init__(
        self,
        store: Store,
        folder: str,
        link_member: str = DOWNLOAD_URL_FIELD,
        range_bytes: int = RANGE_BYTES,
        wave_bytes_per_task: int = BATCH_BYTES_PER_TASK,
    ):
        self._store = store
        self._folder = folder
        self._link_member = link_member
        self._range_bytes = range_bytes
        self._wave_bytes = wave_bytes_per_task * store.tasks

    def fetch(self, runs: DataFrame) -> DataFrame:
        """Fetch the files referenced by ``runs`` and return one log row per requested resource.

        ``kind`` is ``sheet_list``, ``sheet_range``, ``descriptor`` or ``content``. ``outcome`` is
        ``landed``, ``http_<status>``, ``no_link``, ``wrong_size`` or ``not_utf8``.
        """
        return self.fetch_files(manifest_files(runs))

    def fetch_files(self, files: DataFrame) -> DataFrame:
        """Fetch manifest ``files`` and return the log described in :meth:`fetch`."""
        items = checkpoint(files.where("is_read").select("route", "item_id").distinct())
        lookups, workbooks, csv_files = (
            items.where(f"route = '{route}'").select("item_id")
            for route in (LOOKUP, WORKBOOK, CSV)
        )
        logs = [
            self._fetch_sheet_lists(lookups),
            self._fetch_sheet_ranges(lookups, workbooks),
            self._fetch_csv_files(csv_files),
        ]
        return union_all(logs).select(
            "kind", "item_id", "sheet_name", "outcome", "n_bytes"
        )

    def _fetch_sheet_lists(self, lookups: DataFrame) -> DataFrame:
        pending = filter_not_landed(lookups, self._folder, "sheet_lists", ["item_id"])
        responses = self._land(
            _build_requests(pending, SHEET_LIST_PATH, "item_id"), "sheet_lists"
        )
        return _build_fetch_log(responses, "sheet_list", "item_id")

    def _fetch_sheet_ranges(
        self, lookups: DataFrame, workbooks: DataFrame
    ) -> DataFrame:
        sheet_lists = read_landed_or_empty(
            lookups.sparkSession, self._folder, "sheet_lists"
        )
        lookup_sheets = _get_sheet_keys(sheet_lists).join(lookups, "item_id")
        price_sheets = workbooks.withColumn("sheet_name", F.lit(PRICE_SHEET))
        requests = _build_requests(
            lookup_sheets, LOOKUP_SHEET_PATH, *SHEET_KEY
        ).unionByName(_build_requests(price_sheets, PRICE_SHEET_PATH, *SHEET_KEY))
        pending = filter_not_landed(requests, self._folder, "sheet_ranges", SHEET_KEY)
        responses = self._land(pending.dropDuplicates(SHEET_KEY), "sheet_ranges")
        return _build_fetch_log(responses, "sheet_range", *SHEET_KEY)

    def _fetch_csv_files(self, csv_files: DataFrame) -> DataFrame:
        pending = filter_not_landed(csv_files, self._folder, "csv_lines", ["item_id"])
        responses = self._land(
            _build_requests(pending, DESCRIPTOR_PATH, "item_id"), "csv_descriptors"
        )
        links = responses.where("status = 200").select(
            "item_id",
            get_string_field("string(body)", self._link_member).alias("link"),
            F.expr(
                "try_cast(get_json_object(string(body), '$.size') AS bigint) AS size"
            ),
        )
        missing_links = links.where("link IS NULL").selectExpr(
            "item_id", "'no_link' AS outcome"
        )
        batches = self._waves(links.where("link IS NOT NULL"), size="size")
        content_log = union_all([*map(self._fetch_contents, batches), missing_links])
        return _build_fetch_log(responses, "descriptor", "item_id").unionByName(
            content_log.withColumn("kind", F.lit("content"))
        )

    def _fetch_contents(self, links: DataFrame) -> DataFrame:
        """Download files in byte ranges and land the lines of complete, valid UTF-8 files."""
        last_byte_sql = "greatest(coalesce(size, 0) - 1, 0)"
        ranges = links.selectExpr(
            "*",
            f"explode(sequence(0L, {last_byte_sql}, {self._range_bytes}L)) AS start",
        ).selectExpr(
            "*",
            f"if(size IS NULL, {_UNBOUNDED_RANGE_END}, start + {self._range_bytes}) AS end",
        )
        part_columns = {
            "lines": split_lines(decode_utf8("body")),
            "part_bytes": F.length("body"),
        }
        parts = checkpoint(
            fetch_line_ranges(self._store, ranges)
            .withColumns(part_columns)
            .drop("body")
        )
        outcomes = JoinSide.of(_add_part_offsets_and_outcome(parts))
        lines = (
            parts.join(
                outcomes.where("outcome = 'landed'").hinted, ["item_id", "start"]
            )
            .selectExpr(
                "item_id", "lines_before", "posexplode(lines) AS (pos, line_text)"
            )
            .withColumn("line_no", F.expr("lines_before + pos + 1"))
        )
        append_landed(lines, self._folder, "csv_lines")
        return outcomes.rows.where("start = 0").select("item_id", "outcome", "n_bytes")

    def _land(self, requests: DataFrame, table_name: str) -> DataFrame:
        """Send the requests, land the successful responses and return all responses."""

        def land_batch(batch: DataFrame) -> DataFrame:
            # Checkpoint the responses so later reads do not resend the requests.
            responses = checkpoint(fetch_documents(self._store, batch))
            successful = responses.where("status = 200").withColumn(
                "payload", F.expr("string(body)")
            )
            append_landed(successful, self._folder, table_name)
            return responses

        return union_all(map(land_batch, self._waves(requests)))

    def _waves(self, requests: DataFrame, size: str = "NULL") -> Iterator[DataFrame]:
        """Split requests into one or more batches, keeping each item's requests together."""
        requests = checkpoint(requests)
        (n_bytes,) = requests.selectExpr(
            f"sum(greatest({size}, {_DEFAULT_SIZE_BYTES}))"
        ).first()
        n_batches = math.ceil((n_bytes or 1) / self._wave_bytes)
        for batch_no in range(n_batches):
            yield requests.where(f"pmod(xxhash64(item_id), {n_batches}) = {batch_no}")


def _add_part_offsets_and_outcome(parts: DataFrame) -> DataFrame:
    """Return each downloaded part's line offset and the ``outcome`` of its file."""
    file_window = "OVER (PARTITION BY item_id)"
    part_stats = parts.selectExpr("* EXCEPT (lines)", "array_size(lines) AS n_lines")
    return part_stats.selectExpr(
        "item_id",
        "start",
        "sum(n_lines) OVER (PARTITION BY item_id ORDER BY start) - n_lines AS lines_before",
        f"sum(part_bytes) {file_window} AS n_bytes",
        f"""CASE WHEN bool_or(status != 200) {file_window}
                     THEN 'http_' || max(nullif(status, 200)) {file_window}
                 WHEN sum(part_bytes) {file_window} != size THEN 'wrong_size'
                 WHEN bool_or(n_lines IS NULL) {file_window} THEN 'not_utf8'
                 ELSE 'landed'
            END AS outcome""",
    )


def _get_sheet_keys(sheet_lists: DataFrame) -> DataFrame:
    return build_sheet_catalog(sheet_lists).select(SHEET_KEY).dropna().distinct()


def _build_requests(
    df: DataFrame, path_template: str, *argument_cols: str
) -> DataFrame:
    return df.withColumns(
        {"path": F.lit(path_template), "arguments": F.array(*argument_cols)}
    )


def _build_fetch_log(responses: DataFrame, kind: str, *key_cols: str) -> DataFrame:
    return responses.selectExpr(
        f"'{kind}' AS kind",
        *key_cols,
        f"{_OUTCOME_EXPR} AS outcome",
        "bigint(length(body)) AS n_bytes",
    )
