"""quarry: analytics jobs for tables, web pages and short texts on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``,
``functions``), readers and writers (``sources``), end-to-end jobs that read a
folder of Parquet tables (``plans``) and Structured Streaming jobs
(``streaming``).  Every job is declared with the DataFrame or SQL API so that
Catalyst plans it; Python runs inside tasks only for HTML parsing.
"""

__version__ = "0.1.0"
