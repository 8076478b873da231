"""The queries, each as DataFrame functions plus ``*_at(spark, folder)`` entry points.

Next to each module lie ``<query>.sql`` files: DuckDB SQL over the same
tables that states what the query returns, used by the tests.
"""
