"""starforge: a Spark-native warehouse builder for messy business files.

It lands spreadsheet, CSV and Word-table data as text, cleans it with
built-in Spark expressions, routes invalid, duplicate and orphaned lines to
an auditable reject log, builds dimension and fact tables with dense
surrogate keys, and produces revenue, reconciliation and load-control
reports as DataFrames.
"""

__version__ = "0.1.0"
