"""stratum: analytics jobs over an operational HR / sales / audit database, written as Spark plans.

Every job is a function from DataFrames (or a source folder of parquet tables) to a DataFrame.
The work stays inside Catalyst: built-in expressions, joins, aggregations, windows and
Structured Streaming; no row-at-a-time Python runs in any hot path.

Subpackages:
  sources    declared table schemas, table loading, snapshot/append store for written tables
  functions  reusable Column expressions (amounts, lax JSON, XML parsing, geodesy, text)
  operators  composite operators Spark lacks (hierarchy walk, version tables, cell join, diffs, ...)
  plans      the queries themselves, one function per query taking (spark, source_dir)
  streaming  Structured Streaming jobs over the audit log and transaction versions
"""

__version__ = "0.1.0"
