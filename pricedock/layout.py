"""Price file layouts and target table schemas."""

# The stages of a run, in execution order. A file's route is the stage that loads it.
LOOKUP, WORKBOOK, CSV = STAGES = ("lookup", "workbook", "csv")
PRICE_STAGES = (WORKBOOK, CSV)

# File naming: the separator between file name and item ID in a manifest entry, the prefixes used
# for routing, and each route's delimiters around the price type in a file name.
ENTRY_SEPARATOR = "->"
LOOKUP_PREFIX = "lookup"
WORKBOOK_PREFIX = "RMBS"
TYPE_DELIMITERS = {WORKBOOK: ("- ", ".xlsx"), CSV: ("Price", ".csv")}

# Sheets with a fixed name. Any other sheet of a lookup workbook may be its trader mapping.
PRICE_SHEET = "sheetname"
CALENDAR_SHEET = "PricingDays"
EXCLUSION_SHEET = "SycodeToExclude"

# A CSV file has three lines of preamble, then its header.
AS_OF_LINE = 2
HEADER_LINE = 4

# Price columns in file order, mapped to their source headers with spaces removed.
PRICE_HEADERS = {
    "geneva_sycode": "GenevaSycode",
    "cusip": "CUSIP",
    "isin": "ISIN",
    "idc": "IDC",
    "pd": "PD",
    "avg_broker_px": "AvgBrokerPX",
    "ag_mark": "AGMark",
    "review_action": "Action",
    "reason": "Reason",
}
PRICE_COLUMNS = tuple(PRICE_HEADERS)
QUOTE_COLUMNS = ("idc", "pd", "avg_broker_px")
NUMBER_COLUMNS = (*QUOTE_COLUMNS, "ag_mark")

# The four target tables. All their columns are strings.
PRICE_TABLE_COLUMNS = (*PRICE_COLUMNS, "price_type", "date_as_of")
LOOKUP_COLUMNS = {
    "pricing_days": ("me_date", "day1", "day2"),
    "exclusions": ("geneva_sycode", "reason"),
    "traders": ("sycode", "trader"),
}
TARGET_COLUMNS = {"prices": PRICE_TABLE_COLUMNS, **LOOKUP_COLUMNS}

# Maps each target table to its risk reporting table name and column names, in table order.
REPORTING_NAMES = {
    "prices": ("risksourcepricingfiles", (*PRICE_HEADERS.values(), "Type", "DateAsOf")),
    "pricing_days": ("riskpricinglookupfilespricingdays", ("MEDate", "Day1", "Day2")),
    "exclusions": ("riskpricinglookupfilessycodetoexclude", ("GenevaSycode", "Reason")),
    "traders": ("riskpricinglookupfilestradermapping", ("Sycode", "Trader")),
}


def build_string_schema(*columns: str) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)
