"""Row-level SQL expression builders.

Each function takes and returns Spark SQL strings, so an entire projection reaches the JVM in one call.
This keeps query planning fast even when the same rule is applied to every model feature.
"""
