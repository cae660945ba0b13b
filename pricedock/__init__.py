"""Load month-end security prices from workbooks and CSV files into Spark tables."""
