"""The queries: each public function takes (spark, source_dir[, parameters]) and returns a DataFrame.

Reference SQL constants (``*_SQL``) state the same results in DuckDB SQL over the raw tables; the
tests compare each query with its reference.
"""
