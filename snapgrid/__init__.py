"""Reports, audits and analyses of dated snapshot tables on Apache Spark."""

from snapgrid.operators.columns import MissingColumnsError
from snapgrid.operators.periods import Period
from snapgrid.plans.long_table import long_table
from snapgrid.plans.spec import STOCK_REPORT, ReportSpec
from snapgrid.plans.wide_report import build_report, reshape
from snapgrid.session import build_session
from snapgrid.sinks.targets import CsvSheet, CsvWorkbook, ParquetFolder, TextTable
from snapgrid.sources.tables import Snapshots, read_snapshots

__all__ = [
    "STOCK_REPORT",
    "CsvSheet",
    "CsvWorkbook",
    "MissingColumnsError",
    "ParquetFolder",
    "Period",
    "ReportSpec",
    "Snapshots",
    "TextTable",
    "build_report",
    "build_session",
    "long_table",
    "read_snapshots",
    "reshape",
]
