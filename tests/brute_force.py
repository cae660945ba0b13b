"""Plain Python reference implementation that computes the expected result of every query.

It shares no code with the library. Runs are replayed sequentially, JSON is parsed with the
standard library, and arithmetic uses exact fractions.
"""

import json
import re
from collections import Counter, defaultdict, namedtuple
from datetime import date
from decimal import Decimal
from fractions import Fraction
from functools import cached_property
from itertools import groupby, pairwise, zip_longest

import pyarrow.parquet as pq

PRICE_NAMES = (
    "geneva_sycode cusip isin idc pd avg_broker_px ag_mark review_action reason".split()
)
HEADERS = "GenevaSycode CUSIP ISIN IDC PD AvgBrokerPX AGMark Action Reason".split()
# Per lookup table: its payload field, its offset in the seven combined columns, and its width.
LOOKUPS = {
    "pricing_days": ("text", 0, 3),
    "exclusions": ("values", 3, 2),
    "traders": ("values", 5, 2),
}

File = namedtuple("File", "run_id name pos item_id route price_type")
Stage = namedtuple("Stage", "run_id triggered_at route date_as_of files")


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def get_typed_member(value, name, expected_type):
    member = value.get(name) if isinstance(value, dict) else None
    return member if isinstance(member, expected_type) else None


def parse_grid(payload, form):
    rows = get_typed_member(parse_strict_json(payload), form, list)
    if not rows or not all(isinstance(row, list) for row in rows):
        return None
    if any(isinstance(cell, list | dict) for row in rows for cell in row):
        return None
    return [
        [c if c is None or isinstance(c, str) else json.dumps(c) for c in row]
        for row in rows
    ]


def read_records(lines):
    """Parse (number, text) lines into CSV records of (first line, last line, fields, unclosed)."""
    records, state = [], "start"
    for line_no, text in lines:
        if state != "quoted":
            first_line_no = line_no
            fields = [""] if text else []
            state = "start"
        for char in text or "":
            if state == "quoted" and char == '"':
                state = "after_quote"
            elif state == "quoted":
                fields[-1] += char
            elif char == ",":
                fields.append("")
                state = "start"
            elif char == '"' and state != "plain":
                fields[-1] += '"' * (state == "after_quote")
                state = "quoted"
            else:
                fields[-1] += char
                state = "plain"
        if state != "quoted":
            records.append((first_line_no, line_no, fields, False))
    if state == "quoted":
        records.append((first_line_no, line_no, fields, True))
    return records


def fields_of(line):
    [(_, _, fields, unclosed)] = read_records([(1, line)])
    return None if unclosed else fields


def at(cells, index):
    return cells[index] if cells and index < len(cells) else None


def clean_rows(rows, width):
    padded = (tuple(at(row, index) or "" for index in range(width)) for row in rows)
    return list(dict.fromkeys(row for row in padded if any(row)))


def parse_price_type(name, route):
    separator, extension = ("- ", ".xlsx") if route == "workbook" else ("Price", ".csv")
    return (at(name.split(extension)[0].split(separator), 1) or "").capitalize() or None


def number_of(cell):
    text = (cell or "").strip(" ")
    return (
        Decimal(text) if re.fullmatch(r"-?[0-9]{1,12}(\.[0-9]{1,6})?", text) else None
    )


def parse_date(
    cell, pattern="(?P<month>[0-9]{1,2})/(?P<day>[0-9]{1,2})/(?P<year>[0-9]{4})"
):
    match = re.fullmatch(pattern, (cell or "").strip(" "))
    try:
        return match and date(
            **{part: int(text) for part, text in match.groupdict().items()}
        )
    except ValueError:
        return None


def positive(cell):
    value = number_of(cell)
    return value if value and value > 0 else None


def compute_deviation(row):
    quotes = [Fraction(q) for q in map(positive, row[3:6]) if q]
    mark = positive(row[6])
    return (
        abs(Fraction(mark) * len(quotes) / sum(quotes) - 1) if quotes and mark else None
    )


def identifier_fault(id_type, identifier):
    pattern = "[0-9A-Z]{8}[0-9]" if id_type == "cusip" else "[A-Z]{2}[0-9A-Z]{9}[0-9]"
    if not re.fullmatch(pattern, identifier):
        return "shape"
    values = [int(char, 36) for char in identifier[:-1]]
    if id_type == "isin":
        values = [int(digit) for value in values for digit in str(value)]
    weighted = [value * (2 - index % 2) for index, value in enumerate(reversed(values))]
    checksum = sum(int(digit) for value in weighted for digit in str(value))
    return "check_digit" if (checksum + int(identifier[-1])) % 10 else None


def decode_or_none(content):
    try:
        return content.decode()
    except (AttributeError, UnicodeDecodeError):
        return None


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


class LandedTables:
    """A folder's input tables, plus the file and run metadata that expected results depend on."""

    def __init__(self, folder):
        self._folder = folder

    def table(self, name):
        return list(
            zip(*pq.read_table(f"{self._folder}/{name}.parquet").to_pydict().values())
        )

    @cached_property
    def prices(self):
        return self.table("stored_prices")

    @cached_property
    def runs(self):
        return sorted(self.table("load_runs"), key=lambda run: (run[1], run[0]))

    @cached_property
    def files(self):
        """The files of each run that has a valid manifest, keyed by run ID."""
        files_by_run = {}
        for run_id, _, manifest in self.runs:
            entries = parse_strict_json(manifest)
            if not isinstance(entries, list):
                continue
            if not all(
                isinstance(entry, str) and entry.count("->") == 1 for entry in entries
            ):
                continue
            pairs = [entry.split("->") for entry in entries]
            names = [name for name, _ in pairs]
            files_by_run[run_id] = []
            for name, item_id in dict(pairs).items():
                route = "workbook" if name.startswith("RMBS") else "csv"
                route = "lookup" if name.startswith("lookup") else route
                price_type = (
                    None if route == "lookup" else parse_price_type(name, route)
                )
                files_by_run[run_id].append(
                    File(run_id, name, names.index(name), item_id, route, price_type)
                )
        return files_by_run

    @cached_property
    def all_files(self):
        return [file for files in self.files.values() for file in files]

    @cached_property
    def lookup_of_run(self):
        return {
            file.run_id: file
            for file in reversed(self.all_files)
            if file.route == "lookup"
        }

    @cached_property
    def sheet_names(self):
        sheets_by_item = {
            i: get_typed_member(parse_strict_json(p), "value", list)
            for i, _, p in self.table("sheet_lists")
        }
        return {
            item_id: (
                None
                if sheets is None
                else [get_typed_member(sheet, "name", str) for sheet in sheets]
            )
            for item_id, sheets in sheets_by_item.items()
        }

    @cached_property
    def grids(self):
        return {
            (item_id, sheet, form): parse_grid(payload, form)
            for item_id, sheet, _, payload in self.table("sheet_ranges")
            for form in ("values", "text")
        }

    @cached_property
    def lines(self):
        pairs = (
            (item_id, (line_no, text))
            for item_id, line_no, text, _ in self.table("csv_lines")
        )
        return {
            item_id: sorted(dict(lines).items())
            for item_id, lines in group_by_key(pairs).items()
        }

    @cached_property
    def records(self):
        return {
            i: {n: fields_of(text) for n, text in lines}
            for i, lines in self.lines.items()
        }

    @cached_property
    def price_items(self):
        """The validation fault and raw rows of each landed price file, keyed by (route, item ID)."""
        items = {}
        for (item_id, sheet, form), grid in self.grids.items():
            if (sheet, form) == ("sheetname", "values"):
                items["workbook", item_id] = (
                    self._shape_fault(grid, 9),
                    (grid or [])[1:],
                )
        for item_id, records in self.records.items():
            rows = list(records.values())
            fault = self._shape_fault(
                rows if 4 in records and None not in rows else None, 9
            )
            items["csv", item_id] = fault, [
                row for line_no, row in records.items() if line_no > 4
            ]
        return items

    @cached_property
    def item_rows(self):
        return {
            key: clean_rows(rows, 9)
            for key, (fault, rows) in self.price_items.items()
            if not fault
        }

    def chosen_sheets(self, item_id):
        names = [
            name for name in self.sheet_names.get(item_id) or [] if name is not None
        ]
        tables = {"PricingDays": "pricing_days", "SycodeToExclude": "exclusions"}
        return dict.fromkeys(LOOKUPS) | {
            tables.get(name, "traders"): name for name in names
        }

    def calendar_row(self, run_id):
        file = self.lookup_of_run.get(run_id)
        sheet = file and self.chosen_sheets(file.item_id)["pricing_days"]
        return at(self.grids.get((file.item_id, sheet, "text")), 1) if sheet else None

    def date_as_of(self, run_id):
        return at(self.calendar_row(run_id), 0) or None

    def fault(self, file):
        if file.route != "lookup":
            price_item = self.price_items.get((file.route, file.item_id), ["missing"])
            return price_item[0] if file.price_type else "name"
        if file != self.lookup_of_run[file.run_id]:
            return None
        faults = set()
        for table, sheet in self.chosen_sheets(file.item_id).items():
            form, _, width = LOOKUPS[table]
            key = file.item_id, sheet, form
            has_landed = key in self.grids
            faults.add(
                self._shape_fault(self.grids[key], width) if has_landed else "missing"
            )
        return next((f for f in ("missing", "malformed", "width") if f in faults), None)

    @cached_property
    def stages(self):
        """All (stage, status) pairs, in load order."""
        stages = []
        for run_id, triggered_at, _ in self.runs:
            is_aborted = run_id not in self.files
            date_as_of = self.date_as_of(run_id)
            for route in ("lookup", "workbook", "csv"):
                files = [
                    file for file in self.files.get(run_id, []) if file.route == route
                ]
                if is_aborted:
                    status = "not_reached"
                elif not files:
                    status = "skipped"
                elif any(map(self.fault, files)) or (
                    route != "lookup" and not date_as_of
                ):
                    status, is_aborted = "failed", True
                else:
                    status = "loaded"
                stages.append(
                    (Stage(run_id, triggered_at, route, date_as_of, files), status)
                )
        return stages

    def loaded(self, *routes):
        routes = routes or ("workbook", "csv")
        return [
            s for s, status in self.stages if status == "loaded" and s.route in routes
        ]

    def loaded_alone(self, route):
        """Return the stages that would load if the other price route were ignored."""
        return [
            stage
            for stage, _ in self.stages
            if stage.route == route
            and stage.date_as_of
            and not any(
                map(self.fault, [*stage.files, self.lookup_of_run[stage.run_id]])
            )
        ]

    def stamped(self, stage, files=None):
        return [
            (*row, file.price_type, stage.date_as_of)
            for file in files or stage.files
            for row in self.item_rows[file.route, file.item_id]
        ]

    def replayed(self, rows, stages):
        for stage in stages:
            price_types = {file.price_type for file in stage.files}
            rows = [row for row in rows if row[9] not in price_types] + self.stamped(
                stage
            )
        return rows

    def lookup_tables(self, run_id):
        item_id = self.lookup_of_run[run_id].item_id
        sheets = self.chosen_sheets(item_id)
        return {
            table: clean_rows(self.grids[item_id, sheets[table], form][1:], width)
            for table, (form, _, width) in LOOKUPS.items()
        }

    def loads_by_type(self):
        """Map each price type to its (stage, files of that type) pairs, in load order."""
        return group_by_key(
            (price_type, (stage, files))
            for stage in self.loaded()
            for price_type, files in group_by_key(
                (f.price_type, f) for f in stage.files
            ).items()
        )

    @cached_property
    def traders_of(self):
        pairs = (
            (code, trader) for code, trader in self.table("stored_traders") if code
        )
        return {
            code: sorted(set(filter(None, traders)))
            for code, traders in group_by_key(pairs).items()
        }

    @cached_property
    def excluded(self):
        return {code for code, _ in self.table("stored_exclusions") if code}

    @staticmethod
    def side_by_side(tables):
        return [
            (table, *[None] * offset, *row, *[None] * (7 - offset - width))
            for table, (_, offset, width) in LOOKUPS.items()
            for row in tables[table]
        ]

    @staticmethod
    def _shape_fault(rows, width):
        if rows is None:
            return "malformed"
        return None if max(map(len, rows)) == width else "width"


class ExpectedResults(LandedTables):
    """Expected output rows, with one method per query."""

    def manifest_files(self):
        return [file[:5] for file in self.all_files]

    def manifest_faults(self):
        for run_id, _, manifest in self.runs:
            entries = parse_strict_json(manifest)
            if not isinstance(entries, list):
                yield run_id, -1, None, "not_an_array"
                continue
            for pos, entry in enumerate(entries):
                if not isinstance(entry, str):
                    yield run_id, pos, None, "not_a_string"
                elif entry.count("->") != 1:
                    yield run_id, pos, entry, (
                        "many_arrows" if "->" in entry else "no_arrow"
                    )

    def file_price_types(self):
        return [
            (*file[:2], *file[3:]) for file in self.all_files if file.route != "lookup"
        ]

    def fetch_paths(self):
        for file in self.all_files:
            sheets_path = f"items/{file.item_id}/workbook/worksheets/"
            if file.route == "csv":
                yield file.run_id, file.name, f"items/{file.item_id}"
            elif file.route == "workbook":
                yield file.run_id, file.name, f"{sheets_path}sheetname/usedRange"
            elif file == self.lookup_of_run[file.run_id]:
                yield file.run_id, file.name, sheets_path
                for name in set(self.sheet_names.get(file.item_id) or []) - {None}:
                    yield file.run_id, file.name, f"{sheets_path}{name}/usedRange/"

    def lookup_sheet_choice(self):
        for run_id, file in self.lookup_of_run.items():
            for table, sheet in self.chosen_sheets(file.item_id).items():
                yield run_id, table, file.name, file.item_id, sheet

    def run_as_of_dates(self):
        return [(run_id, self.date_as_of(run_id)) for run_id, _, _ in self.runs]

    def file_faults(self):
        invalid_files = filter(self.fault, self.all_files)
        return [
            (f.run_id, f.name, f.item_id, f.route, self.fault(f)) for f in invalid_files
        ]

    def run_outcomes(self):
        return [(s.run_id, s.route, len(s.files), status) for s, status in self.stages]

    def load_fault_log(self):
        fault_log = {
            (r, "manifest", entry, None, f) for r, _, entry, f in self.manifest_faults()
        }
        for stage, status in self.stages:
            missing_date = (
                status == "failed" and stage.route != "lookup" and not stage.date_as_of
            )
            for file in stage.files:
                if fault := self.fault(file) or (missing_date and "no_date"):
                    fault_log.add(
                        (file.run_id, file.route, file.name, file.item_id, fault)
                    )
        return fault_log

    def lookup_rows(self):
        for stage in self.loaded("lookup"):
            for row in self.side_by_side(self.lookup_tables(stage.run_id)):
                yield stage.run_id, *row

    def stamped_price_rows(self):
        for stage in self.loaded():
            for file in stage.files:
                for row in self.stamped(stage, [file]):
                    yield stage.run_id, file.name, stage.route, *row

    def sheet_catalog(self):
        for item_id, names in self.sheet_names.items():
            if names is None:
                yield item_id, -1, None
            for pos, name in enumerate(names or []):
                if name is not None:
                    yield item_id, pos, name

    def sheet_rows(self):
        return [
            (*key, *row)
            for key, grid in self.grids.items()
            for row in enumerate(grid or [])
        ]

    def unreadable_sheets(self):
        return [key for key, grid in self.grids.items() if grid is None]

    def sheet_cells_by_header(self):
        for item_id, sheet, form, row_no, cells in self.sheet_rows():
            for index, cell in enumerate(cells if form == "values" and row_no else []):
                name = at(self.grids[item_id, sheet, form][0], index)
                if cell:
                    yield item_id, sheet, row_no, index + 1, name and name.replace(
                        " ", ""
                    ), cell

    def workbook_price_rows(self, route="workbook"):
        return [
            (i, *row)
            for (r, i), rows in self.item_rows.items()
            if r == route
            for row in rows
        ]

    def csv_price_rows(self):
        return self.workbook_price_rows("csv")

    def csv_folder_rows(self):
        """Read rows by position: files on disk have no line numbers, so gaps shift later lines up."""
        for item_id, records in self.records.items():
            rows = list(records.values())
            if len(rows) >= 4 and None not in rows and not self._shape_fault(rows, 9):
                yield from ((item_id, *row) for row in clean_rows(rows[4:], 9))

    def rejected_items(self, route):
        return [
            (i, f) for (r, i), (f, _) in self.price_items.items() if f and r == route
        ]

    def named_workbook_rows(self):
        for file in self.all_files:
            if file.route == "workbook":
                for row in self.item_rows.get((file.route, file.item_id), []):
                    yield file.run_id, file.name, *row

    def csv_records(self):
        for item_id, records in self.records.items():
            for line_no, fields in records.items():
                role = (
                    "preamble" if line_no < 4 else "header" if line_no == 4 else "data"
                )
                yield item_id, line_no, role, fields, fields is None

    def csv_multiline_records(self):
        for item_id, lines in self.lines.items():
            for record_no, record in enumerate(read_records(lines), 1):
                yield item_id, record_no, *record

    def recovered_price_rows(self):
        for item_id, by_line in self.records.items():
            records = read_records(self.lines[item_id])
            rows = [fields for _, _, fields, _ in records]
            is_valid = not records[-1][3] and not self._shape_fault(rows, 9)
            if is_valid and None in by_line.values() and by_line.keys() >= {1, 2, 3, 4}:
                yield from ((item_id, *row) for row in clean_rows(rows[4:], 9))

    def download_status(self):
        content_by_url = {
            url: content for url, _, content in self.table("csv_downloads")
        }
        versions_by_item = group_by_key(
            (i, (time, p or "")) for i, time, p in self.table("file_descriptors")
        )
        for item_id, versions in versions_by_item.items():
            latest_descriptor = parse_strict_json(max(versions)[1])
            url = get_typed_member(latest_descriptor, "@drive.downloadUrl", str)
            content = content_by_url.get(url)
            if content is None:
                size = None
                status = "no_link" if url is None else "not_downloaded"
            else:
                size = len(content)
                status = "not_utf8" if decode_or_none(content) is None else "ok"
            yield item_id, get_typed_member(
                latest_descriptor, "name", str
            ), url, size, status

    def download_lines(self):
        texts = {
            url: decode_or_none(content) or ""
            for url, _, content in self.table("csv_downloads")
        }
        return [
            (k, *line)
            for k, text in texts.items()
            for line in enumerate(text.splitlines(), 1)
        ]

    def _uploads(self):
        dates = [d for _, d in self.run_as_of_dates() if d]
        lines = group_by_key((url, line) for url, *line in self.download_lines())
        for item_id, name, url, _, status in self.download_status():
            price_type, records = parse_price_type(name or "", "csv"), read_records(
                lines[url]
            )
            fields = [record[2] for record in records]
            faults = [
                status != "ok" and status,
                not price_type and "name",
                self._shape_fault(
                    fields if len(records) >= 4 and not records[-1][3] else None, 9
                ),
                not dates and "no_date",
            ]
            rows = [
                (*row, price_type, *dates[-1:]) for row in clean_rows(fields[4:], 9)
            ]
            yield (item_id, name, url), next(
                filter(None, faults), None
            ), price_type, rows

    def upload_quarantine(self):
        return [(*upload, fault) for upload, fault, _, _ in self._uploads() if fault]

    def load_csv_downloads(self):
        valid_uploads = [upload for _, fault, *upload in self._uploads() if not fault]
        price_types = {price_type for price_type, _ in valid_uploads}
        retained_rows = [row for row in self.prices if row[9] not in price_types]
        return retained_rows + [row for _, rows in valid_uploads for row in rows]

    def load_all_runs(self):
        return self.replayed(self.prices, self.loaded())

    def withdraw_bad_runs(self):
        misdated = {
            row[0] for row in self.preamble_date_check() if row[-1] == "mismatch"
        }
        rolled_back = misdated & {stage.run_id for stage in self.loaded("csv")}
        return self.replayed(
            self.prices, [s for s in self.loaded() if s.run_id not in rolled_back]
        )

    def price_change_feed(self):
        stored_by_type = group_by_key((row[9], row) for row in self.prices)
        for price_type, loads in self.loads_by_type().items():
            before = Counter(stored_by_type[price_type])
            for stage, files in loads:
                after = Counter(self.stamped(stage, files))
                for change, rows in [
                    ("insert", after - before),
                    ("delete", before - after),
                ]:
                    yield from (
                        (stage.run_id, stage.route, change, rows[r], *r) for r in rows
                    )
                before = after

    def prices_with_runs(self):
        run_id_by_type = {row[0]: row[2] for row in self.type_lineage()}
        return [(run_id_by_type.get(row[9]), *row) for row in self.load_all_runs()]

    def raw_file_rows(self):
        for url, content in {
            url: data for url, _, data in self.table("csv_downloads")
        }.items():
            records = read_records(
                enumerate((decode_or_none(content) or "").splitlines())
            )
            rows = [fields for _, _, fields, _ in records]
            fault = self._shape_fault(
                rows if len(rows) >= 4 and not records[-1][3] else None, 9
            )
            if not fault:
                yield from ((url, None, *row) for row in clean_rows(rows[4:], 9))
            elif content is not None:
                yield url, "not_utf8" if decode_or_none(content) is None else fault, *[
                    None
                ] * 9

    def load_workbook_prices(self):
        return self.replayed(self.prices, self.loaded_alone("workbook"))

    def load_csv_prices(self):
        return self.replayed(self.prices, self.loaded_alone("csv"))

    def load_lookup_tables(self):
        tables = {table: self.table(f"stored_{table}") for table in LOOKUPS}
        for stage in self.loaded("lookup"):
            tables = self.lookup_tables(stage.run_id)
        return self.side_by_side(tables)

    def load_into_empty_schema(self):
        for price_type, n_rows in Counter(
            r[9] for r in self.replayed([], self.loaded())
        ).items():
            yield "prices", price_type, n_rows
        lookup_rows = self.load_lookup_tables() if self.loaded("lookup") else []
        for table in LOOKUPS:
            yield table, "", sum(row[0] == table for row in lookup_rows)

    def delete_price_types(self):
        price_types = {file.price_type for file in self.all_files}
        return [row for row in self.prices if row[9] not in price_types]

    def upsert_prices_by_code(self):
        rows_by_key = group_by_key(((row[9], row[0]), row) for row in self.prices)
        for stage in self.loaded():
            rows_by_key.update(
                group_by_key(((row[9], row[0]), row) for row in self.stamped(stage))
            )
        return [row for rows in rows_by_key.values() for row in rows]

    def append_price_archive(self):
        loaded_rows = [(*row[:2], *row[3:]) for row in self.stamped_price_rows()]
        return [(None, None, *row) for row in self.prices] + loaded_rows

    def month_end_history(self):
        rows_by_key = group_by_key((row[9:], row) for row in self.prices)
        for price_type, loads in self.loads_by_type().items():
            for stage, files in loads:
                rows_by_key[price_type, stage.date_as_of] = self.stamped(stage, files)
        return [row for rows in rows_by_key.values() for row in rows]

    def trader_assignment_history(self):
        snapshots_by_code = group_by_key(
            (code, (sorted(filter(None, traders)), stage.triggered_at))
            for stage in self.loaded("lookup")
            for code, traders in group_by_key(
                self.lookup_tables(stage.run_id)["traders"]
            ).items()
            if code
        )
        for code, snapshots in snapshots_by_code.items():
            spans = [
                (k, [time for _, time in g])
                for k, g in groupby(snapshots, lambda pair: pair[0])
            ]
            for version, ((traders, times), next_span) in enumerate(
                zip_longest(spans, spans[1:]), 1
            ):
                yield code, version, traders, len(times), times[
                    0
                ], next_span and next_span[1][0]

    def landing_reconciliation(self):
        trigger_times = {run_id: time for run_id, time, _ in self.runs}
        runs_by_item = group_by_key(
            {(file.item_id, file.run_id) for file in self.all_files}
        )
        landing_times = group_by_key(
            (row[0], row[time_index])
            for name, time_index in (
                ("sheet_lists", 1),
                ("sheet_ranges", 2),
                ("csv_lines", 3),
            )
            for row in self.table(name)
        )
        for item_id in set(runs_by_item) | set(landing_times):
            first_run_at = min(
                (trigger_times[run_id] for run_id in runs_by_item[item_id]),
                default=None,
            )
            last_landed_at = max(landing_times[item_id], default=None)
            if first_run_at and last_landed_at:
                status = "late" if last_landed_at > first_run_at else "on_time"
            else:
                status = "missing" if first_run_at else "unlisted"
            yield item_id, len(
                runs_by_item[item_id]
            ), first_run_at, last_landed_at, status

    def type_collisions(self):
        files_by_key = group_by_key(
            ((f.run_id, f.price_type), f) for f in self.all_files if f.price_type
        )
        for key, files in files_by_key.items():
            routes = Counter(file.route for file in files)
            effect = "csv_overwrites" if len(routes) == 2 else "combined"
            if len(files) > 1:
                yield *key, routes["workbook"], routes["csv"], sorted(
                    f.name for f in files
                ), effect

    def header_drift(self):
        for route, item_id in self.price_items:
            if route == "csv":
                header = self.records[item_id].get(4)
            else:
                header = at(self.grids[item_id, "sheetname", "values"], 0)
            pairs = [] if header is None else zip_longest(HEADERS, header)
            for col_no, (expected, cell) in enumerate(pairs, 1):
                actual = cell and cell.replace(" ", "")
                if expected is None or actual != expected:
                    yield route, item_id, col_no, expected, actual

    def cleaning_counts(self):
        for key, cleaned in self.item_rows.items():
            raw_rows = self.price_items[key][1]
            n_blank = sum(not any(row) for row in raw_rows)
            yield *key, len(raw_rows), n_blank, len(raw_rows) - n_blank - len(
                cleaned
            ), len(cleaned)

    def sheet_display_differences(self):
        for item_id in (
            item_id for route, item_id in self.price_items if route == "workbook"
        ):
            grids = (
                self.grids[item_id, "sheetname", form] or []
                for form in ("values", "text")
            )
            for row_no, pair in enumerate(zip(*grids)):
                for index in range(7 if row_no else 0):
                    loaded, displayed = (at(cells, index) or "" for cells in pair)
                    value = number_of(loaded) if index >= 3 else None
                    if loaded != displayed and (
                        value is None or value != number_of(displayed)
                    ):
                        yield item_id, row_no, index + 1, loaded, displayed

    def preamble_date_check(self):
        iso_pattern = "(?P<year>[0-9]{4})-(?P<month>[0-9]{2})-(?P<day>[0-9]{2})"
        for file in (file for file in self.all_files if file.route == "csv"):
            file_date = parse_date(
                at(self.records.get(file.item_id, {}).get(2), 1), iso_pattern
            )
            as_of_date = parse_date(self.date_as_of(file.run_id))
            status = "match" if file_date == as_of_date else "mismatch"
            yield *file[:2], file_date, as_of_date, (
                status if file_date and as_of_date else "unknown"
            )

    def type_lineage(self):
        for price_type, loads in self.loads_by_type().items():
            stage, files = loads[-1]
            names = sorted(f.name for f in files)
            n_rows = len(self.stamped(stage, files))
            yield price_type, len(
                loads
            ), stage.run_id, stage.route, names, stage.date_as_of, n_rows

    def replace_preview(self):
        before, after = (
            group_by_key(
                (row[9], tuple(cell or "" for cell in row[:9])) for row in rows
            )
            for rows in (self.prices, self.load_all_runs())
        )
        for price_type in set(before) | set(after):
            old, new = before[price_type], after[price_type]
            n_common = (Counter(old) & Counter(new)).total()
            yield price_type, len(old), len(new), n_common, len(old) - n_common, len(
                new
            ) - n_common

    def workbook_csv_differences(self):
        rows_by_key = group_by_key(
            ((row[0], row[12]), row) for row in self.stamped_price_rows()
        )
        for key, rows in rows_by_key.items():
            if len({row[2] for row in rows}) < 2:
                continue
            for code, code_rows in group_by_key(
                (row[3], row) for row in rows if row[3]
            ).items():
                parsed = group_by_key((row[2], number_of(row[9])) for row in code_rows)
                marks = {
                    route: sorted(set(values) - {None})
                    for route, values in parsed.items()
                }
                finding = "marks_differ" if len(marks) == 2 else f"{min(marks)}_only"
                if marks.get("workbook") != marks.get("csv"):
                    yield *key, code, marks.get("workbook"), marks.get("csv"), finding

    def unchanged_reloads(self):
        for price_type, loads in self.loads_by_type().items():
            snapshots = [
                (s, Counter(row[:9] for row in self.stamped(s, f))) for s, f in loads
            ]
            for (prev, old), (stage, new) in pairwise(snapshots):
                if old == new:
                    date_changed = prev.date_as_of != stage.date_as_of
                    yield price_type, stage.run_id, stage.route, prev.run_id, new.total(), date_changed

    def load_timeliness(self):
        for price_type, loads in self.loads_by_type().items():
            if price_type.encode().lower().endswith((b"day1", b"day2")):
                for month_end, stage in {
                    s.date_as_of: s for s, _ in reversed(loads)
                }.items():
                    due = parse_date(
                        at(self.calendar_row(stage.run_id), int(price_type[-1]))
                    )
                    day = stage.triggered_at.date()
                    yield price_type, month_end, stage.run_id, day, due, due and (
                        day - due
                    ).days

    def table_totals(self):
        row_counts = {
            name: len(self.table(f"stored_{name}")) for name in ("prices", *LOOKUPS)
        }
        return [(name, n_rows, n_rows == 0) for name, n_rows in row_counts.items()]

    def typed_prices(self):
        for row in self.prices:
            values = [*map(number_of, row[3:7]), parse_date(row[10])]
            cells = [(cell or "").strip(" ") for cell in (*row[3:7], row[10])]
            n_invalid = sum(
                value is None and cell != "" for value, cell in zip(values, cells)
            )
            yield *row[:3], *values[:4], *row[7:10], values[4], n_invalid

    def price_column_profile(self):
        for price_type, rows in group_by_key(
            (row[9], row) for row in self.prices
        ).items():
            for name, cells in zip(PRICE_NAMES, zip(*rows)):
                distinct_values = set(filter(None, cells))
                counts = (
                    len(cells),
                    cells.count(None),
                    cells.count(""),
                    len(distinct_values),
                )
                yield price_type, name, *counts, max(
                    map(len, distinct_values), default=0
                )

    def identifier_checks(self):
        counts = Counter(
            pair for row in self.prices for pair in zip(("cusip", "isin"), row[1:])
        )
        for (id_type, identifier), n_rows in counts.items():
            if identifier and identifier_fault(id_type, identifier):
                yield id_type, identifier, identifier_fault(id_type, identifier), n_rows

    def security_identity_groups(self):
        groups = {row[0]: {row[0]} for row in self.prices if row[0]}
        codes_by_identifier = group_by_key(
            (identifier, row[0])
            for row in self.prices
            for identifier, pattern in zip(row[1:], ("[0-9A-Z]{9}", "[0-9A-Z]{12}"))
            if row[0] and re.fullmatch(pattern, identifier or "")
        )
        for codes in codes_by_identifier.values():
            merged = set().union(*(groups[code] for code in set(codes)))
            groups.update(dict.fromkeys(merged, merged))
        return [(code, min(group), len(group)) for code, group in groups.items()]

    def lookup_gaps(self):
        n_prices = Counter(row[0] for row in self.prices if row[0])
        for code in {*n_prices, *self.excluded, *self.traders_of}:
            traders = self.traders_of.get(code, [])
            is_excluded = code in self.excluded
            findings = {
                "no_trader": n_prices[code] and not is_excluded and not traders,
                "many_traders": len(traders) > 1,
                "mapped_not_priced": code in self.traders_of and not n_prices[code],
                "excluded_not_priced": is_excluded and not n_prices[code],
                "excluded_but_priced": is_excluded and n_prices[code],
            }
            yield from (
                (code, name, n_prices[code])
                for name, applies in findings.items()
                if applies
            )

    def trader_code_lists(self):
        codes_by_trader = group_by_key(
            (trader or "", code) for code, trader in self.table("stored_traders")
        )
        distinct_codes = {
            trader: sorted(set(filter(None, codes)))
            for trader, codes in codes_by_trader.items()
        }
        return [(trader, codes, len(codes)) for trader, codes in distinct_codes.items()]

    def trader_code_pages(self, page_size=1000):
        for trader, codes, n_codes in self.trader_code_lists():
            for offset in range(0, n_codes, page_size):
                yield trader, offset // page_size + 1, codes[
                    offset : offset + page_size
                ]

    def prices_for_review(self):
        calendar = self.table("stored_pricing_days")
        due_dates = group_by_key(
            (end, (day1 or "", day2 or "")) for end, day1, day2 in calendar if end
        )
        for row in self.prices:
            if row[0] not in self.excluded:
                days = min(due_dates[row[10]], default=(None, None))
                yield *row, self.traders_of.get(row[0], []), *days

    def mark_deviations_by_trader(self):
        rows = self.prices_for_review()
        groups = group_by_key(
            ((t, row[9]), compute_deviation(row))
            for row in rows
            for t in row[11] or [""]
        )
        for key, deviations in groups.items():
            non_null = [deviation for deviation in deviations if deviation is not None]
            n_breaches = sum(deviation > Fraction(3, 100) for deviation in non_null)
            floats = list(map(float, non_null))
            stats = (
                (sum(floats) / len(floats), max(floats)) if non_null else (None, None)
            )
            yield *key, len(deviations), len(non_null), n_breaches, *stats

    def deviations_by_type(self):
        rows = ((row[9], (compute_deviation(row), row[0])) for row in self.prices)
        return group_by_key((key, pair) for key, pair in rows if pair[0] is not None)

    def top_mark_deviations(self):
        for price_type, pairs in self.deviations_by_type().items():
            by_code = group_by_key(
                (code, d) for d, code in pairs if code and code not in self.excluded
            )
            ranked = sorted(
                (-max(deviations), code) for code, deviations in by_code.items()
            )
            for rank, (deviation, code) in enumerate(ranked[:10], 1):
                yield price_type, rank, code, float(-deviation)

    def marks_by_round(self):
        rounds = ("prelim", "day1", "day2", "final")
        marks = defaultdict(lambda: defaultdict(list))
        for row in self.prices:
            book, _, round_name = row[9].lower().rpartition(" ")
            if round_name in rounds and row[0] and number_of(row[6]) is not None:
                marks[book, row[10] or "", row[0]][round_name].append(number_of(row[6]))
        for key, by_round in marks.items():
            max_marks = [
                max(by_round[round_name], default=None) for round_name in rounds
            ]
            yield *key, *max_marks, (
                max_marks[3] - max_marks[0]
                if by_round["prelim"] and by_round["final"]
                else None
            )

    def stale_marks(self):
        series = defaultdict(lambda: defaultdict(list))
        for row in self.month_end_history():
            if row[0] and number_of(row[6]) is not None and parse_date(row[10]):
                series[row[9], row[0]][parse_date(row[10])].append(number_of(row[6]))
        for key, marks in series.items():
            ordered_marks = sorted((day, max(values)) for day, values in marks.items())
            for mark, streak in groupby(ordered_marks, lambda pair: pair[1]):
                days = [day for day, _ in streak]
                if len(days) >= 3:
                    yield *key, days[0], days[-1], len(days), mark

    def staged_csv_rows(self):
        for item_id, records in self.records.items():
            rows = [
                row
                for line_no, row in records.items()
                if line_no > 4 and row and len(row) <= 9
            ]
            yield from ((item_id, *row) for row in clean_rows(rows, 9))

    def quarantined_lines(self):
        for item_id, line_no, role, fields, unclosed in self.csv_records():
            if role == "data" and (unclosed or len(fields) > 9):
                yield item_id, line_no, "unclosed" if unclosed else "too_wide"

    def run_readiness(self):
        landing_times = group_by_key(
            ((False, row[0]), row[2]) for row in self.table("sheet_ranges")
        )
        landing_times |= group_by_key(
            ((True, row[0]), row[3]) for row in self.table("csv_lines")
        )
        for run_id, triggered_at, _ in self.runs:
            if files := self.files.get(run_id):
                file_times = {
                    file.name: landing_times[file.route == "csv", file.item_id]
                    for file in files
                }
                pending = sorted(
                    name for name, times in file_times.items() if not times
                )
                ready_at = (
                    None
                    if pending
                    else max(triggered_at, *map(max, file_times.values()))
                )
                yield run_id, len(files), pending, ready_at

    def landing_volume(self):
        rows = self.table("csv_lines")
        rows_by_hour = group_by_key(
            (row[3].replace(minute=0, second=0, microsecond=0), row) for row in rows
        )
        for hour, group in rows_by_hour.items():
            n_bytes = sum(len((row[2] or "").encode()) for row in set(group))
            yield hour, len(group), len(set(group)), len(
                {row[0] for row in group}
            ), n_bytes

    def codes_by_period(self):
        periods = defaultdict(list, all=[])
        for item_id, line_no, _, landed_at in set(self.table("csv_lines")):
            if line_no > 4 and (code := at(self.records[item_id][line_no], 0)):
                periods[landed_at.date().isoformat()].append(code)
                periods["all"].append(code)
        return periods
