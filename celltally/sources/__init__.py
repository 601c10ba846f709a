"""Sources and sinks: archives, delimited text, spreadsheets, Parquet and the catalog."""
