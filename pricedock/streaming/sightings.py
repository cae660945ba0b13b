"""Join the files listed in manifests with their landed content, regardless of arrival order."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from pricedock.operators.cleaning import union_all


def build_file_events(
    files_df: DataFrame, content_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Emit an event when a file is listed in a manifest and whenever some of its content lands.

    Both inputs are streams. ``landed_at`` is null for manifest events. The stream-stream join
    keeps both sides in state indefinitely, so each Arrow batch of content is pre-aggregated to
    one row per item.
    """

    def get_latest_landings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_item = pa.table(batch).group_by(join_keys, use_threads=False)
            aggregated = by_item.aggregate([("landed_at", "max")])
            yield from aggregated.rename_columns(
                {"landed_at_max": "landed_at"}
            ).to_batches()

    landings_df = content_df.select(*join_keys, "landed_at")
    return union_all(
        [
            files_df,
            files_df.join(
                landings_df.mapInArrow(get_latest_landings, landings_df.schema),
                join_keys,
            ),
        ]
    )
