"""Small test tables of edge-case rows.

All names, codes and prices are synthetic, and much of the text is intentionally malformed.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import PRICE_NAMES

START = datetime(2025, 6, 28, 22, 30, tzinfo=UTC)
HEADER = "Geneva Sycode,CUSIP,ISIN,IDC,PD,Avg Broker PX,AGMark,Action,Reason".split(",")

COLUMNS = {
    "load_runs": ["run_id", "triggered_at", "manifest"],
    "sheet_lists": ["item_id", "landed_at", "payload"],
    "sheet_ranges": ["item_id", "sheet_name", "landed_at", "payload"],
    "csv_lines": ["item_id", "line_no", "line_text", "landed_at"],
    "file_descriptors": ["item_id", "fetched_at", "payload"],
    "csv_downloads": ["download_url", "landed_at", "file_bytes"],
    "stored_prices": [*PRICE_NAMES, "price_type", "date_as_of"],
    "stored_pricing_days": ["me_date", "day1", "day2"],
    "stored_exclusions": ["geneva_sycode", "reason"],
    "stored_traders": ["sycode", "trader"],
}
_TYPES = {
    **dict.fromkeys(["run_id", "line_no"], pa.int64()),
    **dict.fromkeys(
        ["triggered_at", "landed_at", "fetched_at"], pa.timestamp("us", "UTC")
    ),
    "file_bytes": pa.binary(),
}

CODES = ["A1", "A2", "B1", "B2", "C1", "a1", "A1 ", "é", "é", "￮", "😀", "", None]
CUSIPS = [
    "12399AB10",
    "12399AB17",
    "00499L6Z9",
    "12399ab10",
    "12399AB10\n",
    "N/A",
    "",
    None,
]
ISINS = ["ZZ00499L6Z92", "ZZ00499L6Z93", "1200499L6Z92", "00499L6Z9", " ", "", None]
NUMBERS = [
    *[
        "100",
        "103",
        "97.0",
        " 100.00 ",
        "103.000001",
        "0",
        "-1",
        "999999999999.999999",
        "0.000001",
    ],
    *[
        "1,002.50",
        "99-16",
        "1e2",
        "NaN",
        "100\n",
        "\t100",
        "１００",
        "1.",
        "1.1234567",
        " ",
        "",
        None,
    ],
]
ACTIONS = ["Accept", " REVIEW ", "challenge", "Manual", "Keep", "", None]
REASONS = [
    "",
    "",
    None,
    "a, b",
    'said "no"',
    "back\\",
    "[1]",
    '{"a":1}',
    "#1",
    "NULL",
    "żółć",
]
MONTH_ENDS = [
    "1/31/2025",
    "2/28/2025",
    "02/28/2025",
    "3/31/2025",
    " 4/30/2025 ",
    "5/31/2025",
]
EDGE_CASE_DATES = [
    "2/30/2025",
    "13/1/2025",
    "1/1/0000",
    "2025-01-31",
    "1/31/2025\n",
    " ",
    "",
    None,
]
TYPES = [
    "day1",
    "oak DAY2",
    "Oak final",
    "oak prelim",
    "o'k 50% a+b=c/d day1",
    "éTÉ ",
    "007",
    "ßΣ",
]
# These price types are not valid directory names.
TYPES += ["字" * 100, "nul\0 day2"]

EDGE_CASE_MANIFESTS = [
    *[
        None,
        "",
        "null",
        "[]",
        " [ ] ",
        "{}",
        '"a->b"',
        '["a->b"',
        '["a->b"] x',
        '["a->b"]]',
    ],
    *[
        '["a->b"],["c->d"]',
        "['a->b']",
        '["a->b",]',
        '["a\tb->c"]',
        "[NaN]",
        '﻿["a->b"]',
    ],
    *['["a->b"]],"x":[1', '["a->b"]],"complete":true}'],
    '[17, "17", null, ["a->b"], {"a":1,"a":"b->c"}, true, "a->b->c", "a->b->c", "", "s", "a->b"]',
    '["->", "x-\\u003ey", "a-->b", " Price1.csv -> c1 ",'
    ' "Lookup->l0", "lookup->l0", "Price.csv->"]',
    '["RMBS - a - b.xlsx->w0", "RMBS.xlsx - a->w0", "RMBS-a->w0",'
    ' "PricePriceǆ->c0", "Priceǆx->c0"]',
    '["lookup b->none", "lookup a->l1", "lookup b->l0", "Priceaxcsv.csv.csv->c0", "PriceİI->c1"]',
]
EDGE_CASE_SHEET_LISTS = [
    *[
        None,
        "",
        '{"error":{}}',
        '{"value":[]}',
        '{"value":{}}',
        '{"value":"[]"}',
        '{"value":[{',
    ],
    *['[{"value":[]}]', '{"value":[]}{}', '{"Value":[]}', '{"value":[],"value":null}'],
    '{"value":[1,null,{"name":2},{"name":"a","name":"b"},"{\\"name\\":\\"c\\"}",[{"name":"d"}]]}',
    '{"value":5,"value":[{"name":""},{"name":" x "},{"name":" x "},{"Name":"y"},{"name":null}]}',
]
EDGE_CASE_PAYLOADS = [
    *[
        None,
        "",
        '{"error":{}}',
        '{"values":[["a"',
        '{"values":[]}',
        '{"values":[[]],"text":[[]]}',
    ],
    *[
        '{"values":[["a"],null],"text":[["a"]]}',
        '{"text":[["a"],5,{"b":1}],"values":[["a"],[1]]}',
    ],
    *[
        '{"values":[["a",["b"]]]}',
        '{"values":[[{}]]}',
        '{"values":"[[1]]"}',
        '{"values":["[1]"]}',
    ],
    *['{"values":[[1]],"values":5}', '{"values":5,"values":[[1.50,"s"],[true,"[2]"]]}'],
    *[
        '{"values":[[1]]} x',
        "{'values':[[1]]}",
        '{"values":[[NaN]]}',
        '[{"values":[[1]]}]',
    ],
    '{"values":[[1]]}],"x":[',
    ' {"v\\u0061lues" : [ [ 101, 101.0, 99.50, 1E2, -0.25,'
    ' 12345678901234567890123, "\\u00e9" ] ] }\n',
]
EDGE_CASE_LINES = [
    *[
        None,
        "",
        ",,,",
        '"",""',
        " ",
        "a;b",
        "﻿a",
        'a"b,c"',
        '"a"b"c,d',
        '"a,""b""",',
        'a\\,"\\"',
    ],
    *[' "a,b"', "a b", "A1,,,,,,100", '"A1",,,,,,"100",,'],
]
BAD_LINES = ['"', 'a,"b', '"a""', 'b",c', 'x","y', ",,,,,,,,,", "1,2,3,4,5,6,7,8,9,10"]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all ten tables as Parquet. Omitted tables are written empty."""
    for table_name in COLUMNS:
        add_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_rows(folder: Path, table_name: str, rows: list[tuple]) -> None:
    """Append one Parquet file to a table atomically, so a stream never reads a partial file."""
    schema = pa.schema(
        (column, _TYPES.get(column, pa.string())) for column in COLUMNS[table_name]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def csv_line(cells: list[str | None]) -> str:
    quoted = (
        f'"{c.replace('"', '""')}"' if set(c or "") & set('",') else c or ""
        for c in cells
    )
    return ",".join(quoted)


class EdgeCaseTableGenerator:
    """Generates a random month-end load history in which about half of the runs have errors."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self.tables = {name: [] for name in COLUMNS}
        self._add_lookup_workbooks()
        self._add_price_workbooks()
        self._add_csv_files()
        self._add_runs()
        self._add_uploads()
        self._add_stored()
        for name, rows in self.tables.items():
            if name != "load_runs":
                rows += self._random.choices(rows, k=len(rows) // 5)
            self._random.shuffle(rows)

    def _time(self) -> datetime:
        return START + timedelta(minutes=290 * self._random.randrange(25))

    def _price_row(self) -> list[str | None]:
        prices = (self._pick(NUMBERS[: self._pick([2, 5, 99])]) for _ in range(4))
        ids = (
            self._pick(CODES[: self._pick([3, 99])]),
            self._pick(CUSIPS),
            self._pick(ISINS),
        )
        return [*ids, *prices, self._pick(ACTIONS), self._pick(REASONS)]

    def _price_rows(self, count: int) -> list[list]:
        rows = [self._price_row()[: self._pick([9, 9, 9, 7])] for _ in range(count)]
        return [*rows, *rows[:1], [], [None, ""]]

    def _add_sheet(
        self, item_id: str, name: str, values: list, text: list | None = None
    ) -> None:
        payload = json.dumps({"text": text or values, "values": values})
        self.tables["sheet_ranges"].append((item_id, name, self._time(), payload))

    def _add_lookup_workbooks(self) -> None:
        for index in range(20):
            item_id = f"l{index}"
            due_dates = [
                self._pick(["7/1/2025", "6/30/2025", *EDGE_CASE_DATES[-2:]])
                for _ in range(2)
            ]
            month_end = {12: "", 13: "soon"}.get(
                index, MONTH_ENDS[index % len(MONTH_ENDS)]
            )
            mapping = [
                [self._pick(CODES), self._pick(["Ann", "Bo", "", None])]
                for _ in range(9)
            ]
            sheets = {
                "pricingdays": [["one column"]],
                "PricingDays": [
                    ["ME Date", "Day 1", "Day 2"],
                    [month_end, *due_dates],
                    [""],
                    ["x"],
                ],
                self._pick(["Map", "sheetname", "H@ 50%+é", ""]): [
                    ["", None],
                    *mapping,
                    [7, 1.5],
                ],
                "SycodeToExclude": [
                    ["Code", "Why"],
                    *[[self._pick(CODES), "sold"]] * (index % 3),
                ],
            }
            sheet_list = json.dumps({"value": [{"name": name} for name in sheets]})
            if index != 14:
                self.tables["sheet_lists"].append((item_id, self._time(), sheet_list))
            if index in (15, 16):
                del sheets["SycodeToExclude"]
            if index == 16:
                self.tables["sheet_ranges"].append(
                    (item_id, "SycodeToExclude", self._time(), "{")
                )
            if index in (16, 17):
                sheets["PricingDays"].append([""] * 4)
            if index == 18:
                del sheets["PricingDays"][1:]
            for name, grid in sheets.items():
                self._add_sheet(
                    item_id, name, [[45000]] if name == "PricingDays" else grid, grid
                )
        for index, payload in enumerate(EDGE_CASE_SHEET_LISTS):
            self.tables["sheet_lists"].append((f"l{20 + index}", self._time(), payload))

    def _add_price_workbooks(self) -> None:
        value_by_text = {
            "100": 100,
            "97.0": 97.0,
            " 100.00 ": 100.0,
            "0": False,
            "N/A": 123,
        }
        headers = {9: HEADER[::-1], 10: [*HEADER, None], 11: [None, " I D C "]}
        for index in range(12):
            text = [headers.get(index, HEADER), *self._price_rows(index % 6 * 3)]
            values = [[value_by_text.get(cell, cell) for cell in row] for row in text]
            self._add_sheet(
                f"w{index}", "sheetname", values, text[: self._pick([4, 99])]
            )
        self._add_sheet("w12", "SheetName", [HEADER])
        self._add_sheet("c1", "sheetname", [HEADER, ["both a workbook and a CSV file"]])
        self._add_sheet("twin", "sheetname", [HEADER, ["A1", "", "", "", "", "", 100]])
        for index, payload in enumerate(EDGE_CASE_PAYLOADS, 13):
            self.tables["sheet_ranges"].append(
                (f"w{index}", "sheetname", self._time(), payload)
            )

    def _csv_file(self, index: int) -> list[str | None]:
        as_of = self._pick(
            ["2025-01-31", " 2025-02-28 ", "2025-2-28", "2025-02-30", "0000-01-01"]
        )
        rows = [
            [(c or "").strip("\n") for c in row]
            for row in self._price_rows(index % 6 * 3)
        ]
        extra = self._random.sample(EDGE_CASE_LINES, 4) if index % 6 else []
        if index >= 12:
            extra += self._random.choices([*BAD_LINES, "", "plain"], k=index - 11)
        lines = [
            "Marks",
            f"As of,{as_of}",
            None,
            csv_line(HEADER),
            *map(csv_line, rows),
            *extra,
        ]
        return {9: lines[:3], 10: ['﻿"a', *lines], 11: [""] * 5}.get(index, lines)

    def _add_csv_files(self) -> None:
        files = {f"c{index}": self._csv_file(index) for index in range(24)}
        files["twin"] = ["", "", "", csv_line(HEADER), "A1,,,,,,100"]
        files["spanning"] = [
            '"two',
            'lines"',
            *files["c2"][1:],
            'B2,"over',
            None,
            '3, ""lines"""',
        ]
        for item_id in ("", "_x", ".a b+%41/é*@"):
            files[item_id] = files["c2"]
        for item_id, lines in files.items():
            for position, text in enumerate(lines, 1):
                line_no = position if position < 8 else position * 5000
                self.tables["csv_lines"].append((item_id, line_no, text, self._time()))
        for item_id, line_nos in {
            "no 2": [1, 3, 4, 5, 6],
            "no 4": [-1, 0, 1, 2, 3, 5],
        }.items():
            self.tables["csv_lines"] += [
                (item_id, n, f"{n},,,,,,,,", START) for n in line_nos
            ]

    def _add_runs(self) -> None:
        def pick_id(prefix: str, n_valid: int) -> str:
            return f"{prefix}{self._random.randrange(self._pick([n_valid] * 9 + [35]))}"

        manifests = list(EDGE_CASE_MANIFESTS)
        for index in range(90):
            types = self._random.sample(TYPES, 2)
            entries = [
                f"lookup{n}->{pick_id('l', 14)}"
                for n in range(self._pick([0, 1, 1, 1, 1, 2]))
            ]
            for n in range(self._random.randrange(3)):
                entries.append(
                    f"RMBS{n} - {self._pick(types)}.xlsx->{pick_id('w', 10)}"
                )
            for _ in range(self._random.randrange(4)):
                entries.append(
                    f"{self._pick('ab')}Price{self._pick(types)}.csv->{pick_id('c', 9)}"
                )
            if index < 22:
                entries = [
                    f"lookup->l{index}",
                    f"Priceonly {index % 4}->c{index % 4 * 2}",
                ]
            if index < 2:
                entries += [
                    "RMBS - twin->twin",
                    "Pricetwin->twin",
                    "Pricecopy->" + "_x" * index,
                ]
            self._random.shuffle(entries)
            manifests += [json.dumps(entries)] * self._pick([1, 1, 1, 2])
        run_ids = self._random.sample(range(-50, 500), len(manifests))
        self.tables["load_runs"] = [
            (i, self._time(), m) for i, m in zip(run_ids, manifests)
        ]

    def _add_uploads(self) -> None:
        edge_case_bytes = [
            None,
            b"",
            b"\n",
            b"caf\xe9",
            b"\xed\xa0\x80",
            b"\xc0\x80",
            b"\xff\xfea\0",
        ]
        for index in range(24):
            item_id = f"u{index}"
            download_url = f"https://files.example/{index}"
            line_ending = self._pick(["\r\n", "\n", "\r", "\x0b", "\x1e", "\x85", " "])
            lines = [line or "" for line in self._csv_file(index)]
            lines += ['B2,"over', "", 'three ""lines""",x'] * (index % 2)
            content = (line_ending.join(lines) + line_ending * (index % 3)).encode()
            content = edge_case_bytes[index - 17] if index >= 17 else content
            self.tables["csv_downloads"].append((download_url, self._time(), content))
            name = {3: 17, 4: "notes.csv"}.get(index, f"Price{TYPES[-(index % 7)]}.csv")
            for age, url in ((0, download_url), (1, "https://files.example/0")):
                descriptor = {
                    "@drive.downloadUrl": url,
                    "name": name,
                    "p": {"name": ""},
                }
                payload = json.dumps(descriptor)
                self.tables["file_descriptors"].append(
                    (item_id, START - timedelta(age), payload)
                )
        duplicate_key_payload = '{"name":1,"name":"","@drive.downloadUrl":""}'
        edge_case_descriptors = [
            None,
            "{",
            '{"@drive.downloadUrl":1}',
            duplicate_key_payload,
        ]
        for index, payload in enumerate(edge_case_descriptors):
            self.tables["file_descriptors"].append((f"odd{index}", START, payload))
            self.tables["file_descriptors"].append((f"u{13 + index}", START, payload))

    def _add_stored(self) -> None:
        types = [
            *map(str.capitalize, TYPES),
            "day1",
            "",
            "Never Final",
            "Only 0",
            " final",
        ]
        dates = [*MONTH_ENDS[:2] * 6, *EDGE_CASE_DATES]
        prices = [
            (*self._price_row(), self._pick(types), self._pick(dates))
            for _ in range(400)
        ]
        for index in range(30):
            ids = f"K{index * 7 % 30}", f"{index // 2:09}", f"ZZ{(index + 1) // 2:010}"
            prices.append(
                (*ids, "100", "", "", f"10{index % 5}", "", "", "Chain", "1/31/2025")
            )
        self.tables["stored_prices"] = prices
        self.tables["stored_pricing_days"] = [
            tuple(
                self._pick([MONTH_ENDS[0], "10/1/2025", " ", "", None])
                for _ in range(3)
            )
            for _ in range(12)
        ]
        self.tables["stored_exclusions"] = [
            (c, None) for c in ("A2", "A2", "K3", "gone", "", None)
        ]
        self.tables["stored_traders"] = [
            (
                self._pick([*CODES, "idle"]),
                self._pick(["Ann", "ann", "￮", "😀", "", None]),
            )
            for _ in range(25)
        ] + [(None, "Idle"), ("K1", "")]
