"""Named analyses and loads over the retail, extract and people tables.

Every public job takes ``(spark, root, ...)`` where ``root`` is the folder
holding one Parquet dataset per table, and returns a lazy DataFrame.  Keyword
parameters carry the literals of each question, with their usual defaults.
"""
