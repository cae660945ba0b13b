"""A landing area that tests populate one file at a time. All data is synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pricedock.sinks.tables import Table
from pricedock.sources.landing import Landing
from tests.comparing import collect_rows
from tests.odd_tables import HEADER, START, add_rows, write_tables

PREAMBLE = ["Report,Pricing", "As of,2024-01-31", "", ",".join(HEADER)]


def at_hour(hour_offset: int) -> datetime:
    return START + timedelta(hours=hour_offset)


def codes_by_type(prices: Table) -> dict[str, list[str]]:
    """Return the sorted security codes for each price type, including duplicates."""
    codes = {}
    for price_type, code in sorted(
        collect_rows(prices.read().select("price_type", "geneva_sycode"))
    ):
        codes.setdefault(price_type, []).append(code)
    return codes


class SmallLanding:
    def __init__(self, spark: SparkSession, folder: Path):
        self._spark = spark
        self.folder = write_tables(folder)

    @property
    def landing(self) -> Landing:
        """Return a ``Landing`` over the data written so far."""
        return Landing.at(self._spark, self.folder)

    def add(self, table_name: str, *rows: tuple) -> None:
        add_rows(Path(self.folder), table_name, list(rows))

    def sheet(
        self, item_id: str, name: str, values: list, text: list | None = None
    ) -> None:
        payload = json.dumps({"values": values, "text": text or values})
        self.add("sheet_ranges", (item_id, name, START, payload))

    def lookup(
        self, item_id: str, month_end: str = "1/31/2024", **trader_by_code: str
    ) -> None:
        sheet_list = [
            {"name": name} for name in ("PricingDays", "SycodeToExclude", "Map")
        ]
        self.add("sheet_lists", (item_id, START, json.dumps({"value": sheet_list})))
        header = ["ME Date", "Day 1", "Day 2"]
        display_text = [header, [month_end, "2/1/2024", "2/2/2024"], ["", "", ""]]
        self.sheet(
            item_id, "PricingDays", [header, [45322, 45323, 45324]], display_text
        )
        self.sheet(item_id, "SycodeToExclude", [["Geneva Sycode", "Reason"]])
        self.sheet(item_id, "Map", [["Sycode", "Trader"], *trader_by_code.items()])

    def workbook(self, item_id: str, *rows: list) -> None:
        self.sheet(item_id, "sheetname", [HEADER, *rows])

    def csv(self, item_id: str, *lines: str) -> None:
        numbered = enumerate([*PREAMBLE, *lines], 1)
        self.add(
            "csv_lines",
            *((item_id, line_no, text, START) for line_no, text in numbered),
        )

    def run(self, run_id: int, *entries: str) -> DataFrame:
        """Append a load run triggered ``run_id`` hours after ``START`` and return its row."""
        self.add("load_runs", (run_id, at_hour(run_id), json.dumps(entries)))
        return self.landing.load_runs.where(f"run_id = {run_id}")
