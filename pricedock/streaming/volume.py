"""Monitor hourly CSV landing volume and duplicate deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricedock.functions.times import utc_hour
from pricedock.operators.line_masks import BIT_INDEX_SQL, WORD_INDEX_SQL
from pricedock.sinks.warehouse import Warehouse
from pricedock.streaming.batches import batch_table_spec, for_each_batch

_WORD_KEY = {"hour_start": "timestamp", "item_id": "string", "word": "bigint"}
_TOTALS = dict.fromkeys(["n_deliveries", "n_lines", "n_bytes"], "bigint")

# Running totals per bitmask word (64 lines) after each batch that updated it. They never decrease.
LANDING_VOLUME = batch_table_spec("landing_volume", _WORD_KEY | _TOTALS)


def count_landings(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count lines by the hour they landed in, regardless of how late they are processed."""
    volume_table = warehouse.table(LANDING_VOLUME)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        volume_table.write_partition(str(batch_id), batch_df)

    # Pack each line's byte length and bit index into one value. Duplicates of a line have the
    # same length, so the state holds at most 64 values per word.
    packed_line_sql = f"64L * coalesce(octet_length(line_text), 0) + {BIT_INDEX_SQL}"
    totals_df = (
        lines.withColumns(
            {"hour_start": utc_hour("landed_at"), "word": F.expr(WORD_INDEX_SQL)}
        )
        .groupBy(*_WORD_KEY)
        .agg(
            F.expr("count(*) AS n_deliveries"),
            F.expr(f"collect_set({packed_line_sql}) AS seen"),
        )
        .selectExpr(
            "* EXCEPT (seen)",
            "bigint(size(seen)) AS n_lines",
            "aggregate(seen, 0L, (total, line) -> total + line div 64) AS n_bytes",
        )
    )
    return for_each_batch(
        LANDING_VOLUME.name, totals_df, warehouse, write_batch, every, "update"
    )


def get_hourly_volume(warehouse: Warehouse) -> DataFrame:
    """Return exact totals per UTC hour for the data :func:`count_landings` has processed so far."""
    by_word = warehouse.table(LANDING_VOLUME).read().groupBy(*_WORD_KEY)
    latest_totals_df = by_word.agg(*(F.max(metric).alias(metric) for metric in _TOTALS))
    return latest_totals_df.groupBy("hour_start").agg(
        F.expr("sum(n_deliveries) AS n_deliveries"),
        F.expr("sum(n_lines) AS n_lines"),
        F.expr("count(DISTINCT item_id) AS n_files"),
        F.expr("sum(n_bytes) AS n_bytes"),
    )
