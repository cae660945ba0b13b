"""Process manually uploaded CSV files. Each descriptor links to raw bytes, expected to be UTF-8."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricedock.functions.csv_text import decode_utf8, split_lines, split_records
from pricedock.functions.json_values import get_string_field
from pricedock.operators.cleaning import deduplicate_large_rows
from pricedock.operators.joins import make_splittable

# The descriptor field that holds the file's download URL.
DOWNLOAD_URL_FIELD = "@drive.downloadUrl"


def download_status(descriptors: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the download status of each item's latest descriptor.

    ``status`` is ``no_link``, ``not_downloaded``, ``not_utf8`` or ``ok``. Uploads are overwritten,
    so there is no fallback to an older descriptor when the latest is unusable.
    """
    latest_df = descriptors.groupBy("item_id").agg(
        F.expr("max(struct(fetched_at, payload)).payload AS payload")
    )
    metadata_df = latest_df.select(
        "item_id",
        get_string_field("payload", "name").alias("file_name"),
        get_string_field("payload", DOWNLOAD_URL_FIELD).alias("download_url"),
    )
    return metadata_df.join(
        make_splittable(_profile_downloads(downloads)), "download_url", "left"
    ).selectExpr(
        "item_id",
        "file_name",
        "download_url",
        "n_bytes",
        """CASE WHEN download_url IS NULL THEN 'no_link'
                WHEN n_bytes IS NULL THEN 'not_downloaded'
                WHEN NOT is_utf8 THEN 'not_utf8'
                ELSE 'ok'
           END AS status""",
    )


def find_undecodable_downloads(downloads: DataFrame) -> DataFrame:
    """Return the URL and size of each download that is not valid UTF-8."""
    return (
        _profile_downloads(downloads)
        .where("n_bytes IS NOT NULL AND NOT is_utf8")
        .drop("is_utf8")
    )


def download_lines(downloads: DataFrame) -> DataFrame:
    """Deduplicate downloads by URL and split those that are valid UTF-8 into numbered lines."""
    deduplicated_df = deduplicate_large_rows(downloads, ["download_url"])
    return _explode_lines(deduplicated_df, split_lines(decode_utf8("file_bytes")))


def parse_download_records(downloads: DataFrame) -> DataFrame:
    """Like :func:`download_lines`, but with one full CSV record per row and no deduplication."""
    return _explode_lines(downloads, split_records(decode_utf8("file_bytes")))


def _profile_downloads(downloads: DataFrame) -> DataFrame:
    return downloads.selectExpr(
        "download_url",
        "bigint(octet_length(file_bytes)) AS n_bytes",
        "is_valid_utf8(string(file_bytes)) AS is_utf8",
    ).dropDuplicates(["download_url"])


def _explode_lines(downloads: DataFrame, lines: Column) -> DataFrame:
    exploded_df = downloads.select("download_url", F.posexplode(lines))
    return exploded_df.selectExpr(
        "download_url", "pos + 1L AS line_no", "col AS line_text"
    )
