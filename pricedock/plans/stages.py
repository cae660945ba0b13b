"""What a set of runs would load, worked out for all of them at once.

Replaying runs one by one would write most rows only to replace them again. Since a stage replaces
its types entirely, only the last loaded stage of each type matters, and only its files are read.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricedock.functions.file_names import get_stage_index
from pricedock.layout import (
    CSV,
    LOOKUP,
    PRICE_COLUMNS,
    PRICE_STAGES,
    PRICE_TABLE_COLUMNS,
    STAGES,
    WORKBOOK,
)
from pricedock.operators.cleaning import pack_columns, union_all, unpack_columns
from pricedock.operators.csv_files import parse_price_lines
from pricedock.operators.joins import JoinSide, make_splittable
from pricedock.operators.manifests import select_lookup_files, manifest_files
from pricedock.operators.sheets import extract_sheet_price_rows
from pricedock.operators.validation import (
    get_validation_errors,
    check_files,
    validate_items,
    get_month_end_dates,
)
from pricedock.sources.landing import Landing

# One item may serve as a workbook in one manifest and as a CSV file in another.
ITEM_KEY = ["route", "item_id"]
# What is known of a price file once it has been checked.
PRICE_FILE_COLUMNS = (
    "run_id",
    "triggered_at",
    "route",
    "file_name",
    "item_id",
    "price_type",
    "date_as_of",
    "has_rows",
)
_SHARE_ROWS = 200_000


def validate_manifest_files(
    landing: Landing, files: JoinSide | None = None, routes: Collection[str] = STAGES
) -> DataFrame:
    """Manifest ``files`` of the given routes with their faults, dates and stage status.

    Without ``files``, those of all landed runs are checked against the whole landing area.
    """
    if files is None:
        named = manifest_files(landing.load_runs)
    else:
        named = files.rows
        landing = _prune_landing(landing, files)
    lines = landing.csv_lines if CSV in routes else None
    return check_files(
        named, validate_items(landing.sheet_lists, landing.sheet_ranges, lines)
    )


def get_run_faults(landing: Landing, runs: DataFrame) -> DataFrame:
    """All that would stop one of ``runs``."""
    return get_validation_errors(
        runs, validate_manifest_files(landing, JoinSide.of(manifest_files(runs)))
    )


def get_loadable_price_files(checked: DataFrame, *more_columns: str) -> DataFrame:
    """The files of the workbook and CSV stages that load."""
    loaded = checked.where(f"status = 'loaded' AND route != '{LOOKUP}'")
    return loaded.select(*PRICE_FILE_COLUMNS, *more_columns)


def get_valid_lookup_files(landing: Landing) -> JoinSide:
    """The lookup workbook of every run whose lookup stage loads."""
    files = JoinSide.of(select_lookup_files(manifest_files(landing.load_runs)))
    sound = validate_manifest_files(landing, files, [LOOKUP]).where("fault IS NULL")
    return JoinSide.of(
        sound.select("run_id", "triggered_at", "item_id", "trader_sheet")
    )


def get_run_dates(landing: Landing) -> DataFrame:
    """``date_as_of`` of each landed run that has one, whatever else is wrong with the run."""
    dates = make_splittable(
        get_month_end_dates(landing.sheet_lists, landing.sheet_ranges)
    )
    dated = select_lookup_files(manifest_files(landing.load_runs)).join(
        dates, "item_id"
    )
    return dated.select("run_id", "triggered_at", "date_as_of")


def stage_order() -> Column:
    """Sorts stages as they are applied: by time, then by run, then lookup, workbook, CSV."""
    return F.struct(
        "triggered_at", "run_id", get_stage_index("route").alias("stage_no")
    )


def filter_to_latest_stage(files: DataFrame, *keys: str) -> DataFrame:
    """For each key, the files of the last stage that has it.

    Spark discards lower ranks before the shuffle, so a key that most runs name stays cheap.
    """
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(stage_order()))
    return (
        files.withColumn("age", F.rank().over(latest_first))
        .where("age = 1")
        .drop("age")
    )


def item_rows(
    landing: Landing, files: JoinSide, routes: Collection[str] = PRICE_STAGES
) -> DataFrame:
    """The price rows of at least the items that the sound ``files`` name, repeats included."""
    landing = _prune_landing(landing, files)
    by_route = {}
    if WORKBOOK in routes:
        by_route[WORKBOOK] = extract_sheet_price_rows(landing.sheet_ranges)
    if CSV in routes:
        by_route[CSV] = parse_price_lines(landing.csv_lines)
    return union_all(
        rows.withColumn("route", F.lit(route)) for route, rows in by_route.items()
    )


def get_rows_with_file_metadata(
    landing: Landing,
    files: JoinSide,
    routes: Collection[str] = PRICE_STAGES,
    columns: Sequence[str] = PRICE_COLUMNS,
) -> DataFrame:
    """The distinct values of ``columns`` in each of the sound ``files``, beside that file's own.

    Repeats go before the join, so an item is cleaned once however many files name it. If the files
    give their ``max_rows``, large items are cut into shares, and one shuffle serves both steps.
    """
    rows = item_rows(landing, files, routes).select(*ITEM_KEY, *columns)
    if "max_rows" not in files.rows.columns:
        return rows.distinct().join(files.hinted, ITEM_KEY)
    sized = _with_salt_bucket_count(files.rows)
    share_key = [*ITEM_KEY, "share"]
    large = F.broadcast(
        sized.where("n_shares > 1").select(*ITEM_KEY, "n_shares").distinct()
    )
    shares = sized.selectExpr(
        "* EXCEPT (n_shares)", "explode(sequence(0, n_shares - 1)) AS share"
    )
    stamped = (
        pack_columns(rows, columns)
        .join(large, ITEM_KEY, "left")
        .selectExpr(
            *ITEM_KEY,
            "pmod(xxhash64(packed), coalesce(n_shares, 1)) AS share",
            "packed",
        )
        .repartition(*share_key)
        .distinct()
        .join(files.reduced_to(shares).hinted, share_key)
    )
    return unpack_columns(stamped.drop("share"), columns)


def get_latest_row_candidates(landing: Landing, files: JoinSide) -> DataFrame:
    """Stamped rows with their ``stage``: all of each security's last, and few of earlier ones.

    Spark discards lower ranks before the shuffle. The shares of a large file are ranked apart, so
    that a catch-all code does not fill one task; only there can rows of earlier stages remain.
    """
    code, *others = PRICE_COLUMNS
    stamps = ["file_name", "price_type", "date_as_of", stage_order().alias("stage")]
    share = F.pmod(F.xxhash64("packed"), "n_shares").alias("share")
    latest_first = Window.partitionBy("price_type", code, "share").orderBy(
        F.desc("stage")
    )
    late = (
        pack_columns(item_rows(landing, files), others)
        .join(files.reduced_to(_with_salt_bucket_count(files.rows)).hinted, ITEM_KEY)
        .select(code, "packed", share, *stamps)
        .withColumn("age", F.rank().over(latest_first))
        .where("age = 1")
        .distinct()
    )
    return unpack_columns(late, others).select(*PRICE_TABLE_COLUMNS, "stage")


def repartition_rows_by_type(
    landing: Landing,
    files: JoinSide,
    routes: Collection[str] = PRICE_STAGES,
    share_rows: int = 1_000_000,
) -> DataFrame:
    """The price rows of ``files``, which give each type from one stage, arranged for writing.

    One shuffle both drops the repeats within a file and gathers each type. A large type is cut, by
    a hash of the row, into shares of about ``share_rows``.
    """
    n_shares = f"int(ceil(sum(max_rows) OVER (PARTITION BY price_type) / {share_rows}))"
    sized = files.reduced_to(files.rows.withColumn("n_shares", F.expr(n_shares)))
    share = F.pmod(F.hash("file_name", *PRICE_COLUMNS), "n_shares").alias("share")
    return (
        item_rows(landing, files, routes)
        .join(sized.hinted, ITEM_KEY)
        .select("file_name", *PRICE_TABLE_COLUMNS, share)
        .repartition("price_type", "share")
        .distinct()
    )


def get_keys_without_rows(files: DataFrame, key: str = "price_type") -> DataFrame:
    """The values of ``key`` that ``files`` name without bringing a single row."""
    named = files.groupBy(key).agg(F.expr("bool_or(has_rows) AS has_rows"))
    return named.where("NOT has_rows").select(key)


def _prune_landing(landing: Landing, files: JoinSide) -> Landing:
    """Leave out other items, unless that takes a shuffle, which would gather each in one task."""
    return landing.through(files.prefilter("item_id")) if files.is_small else landing


def _with_salt_bucket_count(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "n_shares", F.expr(f"greatest(ceil(max_rows / {_SHARE_ROWS}), 1)")
    )
