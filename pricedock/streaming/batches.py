"""Helpers for processing micro-batches and writing their output exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricedock.session import checkpoint
from pricedock.sinks.tables import TableSpec
from pricedock.sinks.warehouse import Warehouse

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint each batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each of a query's many state stores preallocates megabytes of disk, even if empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def for_each_batch(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to the warehouse and resumes from there.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without one, the query processes
    all available data and stops. Each batch is materialized once, however often ``batch_handler``
    reads it. The state store defaults to RocksDB unless the session has configured a provider.
    """
    spark = warehouse.spark
    view_name = f"{warehouse.schema}_{name}"

    def run_in_warehouse_session(batch_df: DataFrame, batch_id: int) -> None:
        # The batch belongs to the stream's cloned session. Writing from there would leave the
        # warehouse session's cached file listings stale, so share it through a global temp view.
        checkpoint(batch_df).createOrReplaceGlobalTempView(view_name)
        try:
            batch_handler(spark.table(f"global_temp.`{view_name}`"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    for setting, value in _STATE_SETTINGS.items():
        spark.conf.set(setting, spark.conf.get(setting, value))
    writer = stream_df.writeStream.foreachBatch(run_in_warehouse_session)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        outputMode=output_mode,
        queryName=f"{warehouse.schema}.{name}",
        checkpointLocation=warehouse.progress_folder(name),
    )


def batch_table_spec(name: str, columns: dict[str, str]) -> TableSpec:
    """Return the spec for a table partitioned by micro-batch ID.

    Batch IDs come from the stream's checkpoint, so keep or drop the table and checkpoint together.
    """
    return TableSpec(name, {**columns, "batch_id": "string"}, partition_by="batch_id")
