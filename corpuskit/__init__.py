"""corpuskit: news-archive ingest, word statistics and table-stored matrices on Spark.

Every operator is a function from DataFrames (or Columns) to DataFrames (or Columns).
Jobs that read a folder of tables and return a result live in :mod:`corpuskit.plans`
and :mod:`corpuskit.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
