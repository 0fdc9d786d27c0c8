"""Report files: CSV, TSV and JSON writers and multi-format export."""

from cohortlab.sinks.files import (
    ExportRecord,
    export_result,
    read_csv_report,
    read_json_report,
    write_csv,
    write_json,
)

__all__ = ["ExportRecord", "export_result", "read_csv_report", "read_json_report", "write_csv", "write_json"]
