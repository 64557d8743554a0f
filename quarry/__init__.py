"""quarry: batch data jobs on Spark DataFrames.

The package turns fetched web pages, trip records, short labelled posts and a
small shop database into clean tables and reports.  Every operator is a plain
function from DataFrames (or Columns) to DataFrames (or Columns), so Spark's
optimizer sees the whole plan; Python runs inside tasks only where a page of
HTML has to be parsed.

Layout:

* ``quarry.sources``   - readers and writers (CSV, JSON, Parquet, text, tables)
* ``quarry.functions`` - column functions (cleaning, tokens, dates, LIKE)
* ``quarry.operators`` - relational, ranking, profiling, HTML and change operators
* ``quarry.plans``     - whole jobs that read a folder of tables and return results
* ``quarry.streaming`` - restartable incremental versions of the trip jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
