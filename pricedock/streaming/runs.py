"""Run the loader continuously, as manifests and their files arrive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricedock.operators.cleaning import union_all
from pricedock.operators.joins import JoinSide
from pricedock.operators.manifests import manifest_files
from pricedock.plans.loader import Loader
from pricedock.streaming.batches import for_each_batch
from pricedock.streaming.sightings import build_file_events


def start_runs_stream(
    runs: DataFrame, loader: Loader, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of runs, tolerating out-of-order and duplicate delivery.

    Use this when files land before their run or are fetched by the loader. The loader's journal
    prevents a late-arriving run from overwriting a newer run's data or reinserting what it
    deleted. A failed run is logged, and retried only if it is redelivered.
    """

    def apply_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loader.landing.refresh()
        loader.apply(batch_df)

    return for_each_batch(
        "_".join(["runs", *loader.stages]), runs, loader.warehouse, apply_batch, every
    )


def start_landing_stream(
    runs: DataFrame,
    content_streams: Iterable[DataFrame],
    loader: Loader,
    every: str | None = None,
) -> StreamingQuery:
    """Load runs while their files are still landing, re-evaluating each as more data arrives.

    The streams must come from the loader's own landing area; ``content_streams`` holds its sheet
    lists, sheet ranges and CSV lines. They identify the runs affected by each batch, and only those
    runs' files are read. A pending run does not block others and keeps its position in run order.
    """

    def reprocess_affected_runs(batch_df: DataFrame, _batch_id: int) -> None:
        affected_runs = JoinSide.of(batch_df.distinct())
        if affected_runs.n_rows:
            loader.landing.refresh()
            landed_runs_df = loader.landing.load_runs.transform(
                affected_runs.prefilter("run_id")
            )
            loader.reconsider(
                landed_runs_df.join(affected_runs.hinted, "run_id", "left_semi")
            )

    files_df = manifest_files(runs).where("is_read").select("item_id", "run_id")
    # Include the runs themselves: a rejected manifest yields no files, but its error must be logged.
    events_df = union_all(
        [runs, build_file_events(files_df, union_all(content_streams), ["item_id"])]
    ).select("run_id")
    query_name = "_".join(["landing", *loader.stages])
    return for_each_batch(
        query_name, events_df, loader.warehouse, reprocess_affected_runs, every
    )
