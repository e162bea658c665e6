"""Sources and sinks: raw tables, text logs, CSV, JDBC and saved extracts."""

from spark_outliers.sources.tables import read_table, read_text_lines, table_path
from spark_outliers.sources.text_logs import access_log_scan, read_text, whitespace_log_scan

__all__ = ["read_table", "read_text_lines", "table_path", "access_log_scan", "read_text", "whitespace_log_scan"]
