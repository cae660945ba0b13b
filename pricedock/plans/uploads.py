"""Load manually uploaded CSV files, which are not in any manifest, and quarantine invalid ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricedock.functions.file_names import extract_price_type
from pricedock.layout import CSV
from pricedock.operators.csv_files import parse_distinct_price_rows, validate_csv_files
from pricedock.operators.downloads import parse_download_records, download_status
from pricedock.operators.joins import JoinSide, make_splittable
from pricedock.plans.stages import get_run_dates, get_keys_without_rows
from pricedock.sinks.tables import TableSpec, string_columns
from pricedock.sinks.warehouse import Warehouse
from pricedock.sources.landing import Landing

log = logging.getLogger(__name__)

_UPLOAD_KEY = ["item_id", "file_name", "download_url"]

UPLOAD_JOURNAL = TableSpec("upload_journal", string_columns(*_UPLOAD_KEY))
UPLOAD_QUARANTINE = TableSpec(
    "upload_quarantine", string_columns(*_UPLOAD_KEY, "reason")
)


def load_uploads(landing: Landing, warehouse: Warehouse) -> None:
    """Overwrite the price types of all new, valid uploads, using the latest month-end date.

    Unlike the files of a run, uploads succeed or fail independently. The quarantine table lists the
    items rejected by this load. Each upload is loaded once, so it cannot overwrite later prices.
    """
    journal = warehouse.table(UPLOAD_JOURNAL)
    validated = validate_uploads(landing, get_latest_month_end(landing))
    new_uploads = JoinSide.of(validated.join(journal.read(), _UPLOAD_KEY, "left_anti"))
    accepted = new_uploads.where("fault IS NULL")
    rejected = new_uploads.where("fault IS NOT NULL")
    quarantine = warehouse.table(UPLOAD_QUARANTINE)
    quarantine.refresh(rejected.rows.withColumnRenamed("fault", "reason"))
    log.info("uploads that were not loaded are listed in %s", quarantine.name)

    records = parse_download_records(
        landing.csv_downloads.transform(accepted.prefilter("download_url"))
    )
    rows = parse_distinct_price_rows(records, "download_url").join(
        accepted.hinted, "download_url"
    )
    warehouse.prices.replace_partitions(
        rows, clear=get_keys_without_rows(accepted.rows)
    )
    journal.append(accepted.rows.repartition("price_type"))


def validate_uploads(landing: Landing, date_as_of: str | None) -> DataFrame:
    """Return each upload with its ``price_type`` and its first validation ``fault``, if any."""
    statuses = download_status(landing.file_descriptors, landing.csv_downloads)
    csv_validation = validate_csv_files(
        parse_download_records(landing.csv_downloads), "download_url"
    )
    uploads = make_splittable(statuses).join(
        make_splittable(csv_validation), "download_url", "left"
    )
    month_end = F.lit(date_as_of).cast("string")
    enriched_uploads = uploads.withColumns(
        {"price_type": extract_price_type("file_name", CSV), "date_as_of": month_end}
    )
    fault_sql = """
        CASE WHEN status != 'ok' THEN status
             WHEN price_type IS NULL THEN 'name'
             WHEN n_bytes = 0 THEN 'malformed'
             WHEN fault IS NOT NULL THEN fault
             WHEN date_as_of IS NULL THEN 'no_date'
        END"""
    return enriched_uploads.withColumn("fault", F.expr(fault_sql)).drop(
        "status", "n_bytes"
    )


def get_latest_month_end(landing: Landing) -> str | None:
    """Return the ``date_as_of`` of the latest run that has one."""
    latest = get_run_dates(landing).selectExpr(
        "max_by(date_as_of, struct(triggered_at, run_id))"
    )
    return latest.first()[0]
