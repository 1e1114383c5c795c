"""sluice: batch ingestion, reshaping and export of landed files on Spark DataFrames.

Landed files arrive as tables of raw lines (one row per line, with the file name, the
line number and a landing id).  sluice parses those lines with declared schemas
(line-delimited JSON, delimited text, plain text), keeps malformed lines as flagged rows,
reshapes the parsed tables with composable DataFrame functions and exports them as JSON,
delimited text, Parquet or database tables.

Every step is a Spark DataFrame transformation built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into scans and plans shuffles only where a step
needs one (distinct rows, ordered previews, multiset comparisons).
"""

__version__ = "0.1.0"
