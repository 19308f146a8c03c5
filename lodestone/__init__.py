"""lodestone: Spark jobs for delimited text, wide-column cell tables, file listings and message streams.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans partial aggregation itself.
The sub-packages are:

- ``functions``: column expressions shared by the operators (token splitting, strict number parsing,
  4-byte integer codecs, path helpers).
- ``sources``: readers for line tables, text files and whole files, and the text/table writers.
- ``operators``: the data work itself (word counts, traffic totals, score means, lookup joins,
  friend-graph analysis, cell-table reads and writes, file inventories).
- ``plans``: named jobs that read the input tables from a folder and return the result DataFrame.
- ``streaming``: Structured Streaming versions of the running counts, landings and upserts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
