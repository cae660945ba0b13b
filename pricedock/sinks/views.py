"""Views that expose the four target tables under the names used by risk reporting."""

from pricedock.layout import REPORTING_NAMES
from pricedock.sinks.warehouse import TARGETS, Warehouse


def publish_views(warehouse: Warehouse) -> list[str]:
    """Create the views in the warehouse's schema, and return their names.

    The views reflect all later loads, and a filter on ``Type`` still prunes partitions.
    """
    view_names = []
    for target, (name, aliases) in REPORTING_NAMES.items():
        table, view = warehouse.table(TARGETS[target]), f"`{warehouse.schema}`.`{name}`"
        table.create()
        columns = (
            f"{column} AS {alias}" for column, alias in zip(table.spec.columns, aliases)
        )
        query = f"SELECT {', '.join(columns)} FROM ({table.as_sql()})"
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
        view_names.append(view)
    return view_names
