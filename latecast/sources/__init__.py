"""Data sources and sinks: tables, CSV files, line-delimited feeds, logs, databases and the geocoder."""
