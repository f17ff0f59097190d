"""Exactly-once ingestion of log files and shipped log lines into the usage table."""

from logloom.ingest.folder_load import FolderLoad, LoadOptions, LoadReport, load_folder
from logloom.ingest.lines import load_lines, merge_lines
from logloom.ingest.recovery import recover_records
from logloom.ingest.usage_table import UsageTable
from logloom.ingest.watch import watch_folder

__all__ = [
    "FolderLoad",
    "LoadOptions",
    "LoadReport",
    "UsageTable",
    "load_folder",
    "load_lines",
    "merge_lines",
    "recover_records",
    "watch_folder",
]
