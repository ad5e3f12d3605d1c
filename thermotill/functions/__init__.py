"""Column expressions, all evaluated inside the JVM.

Value arguments are column names or Spark SQL expressions, as in `selectExpr`.
Each function passes Spark a single SQL expression, which is much faster to plan than the
equivalent built from dozens of `Column` calls.
"""
