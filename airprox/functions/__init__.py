"""Row-level expression builders for geometry, timestamps, text and risk classification.

Each takes and returns Spark SQL strings, so the same expression works in `selectExpr`, join conditions,
lambdas and `spark.sql`. Wrap the result in `pyspark.sql.functions.expr` to get a Column.
"""
