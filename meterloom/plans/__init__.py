"""Predefined jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take an ``output_dir`` or ``store_dir``, which defaults to a new
directory under the cluster's shared directory. A job module's companion ``<module>_sql`` defines
the expected results in plain DuckDB SQL, and the tests compare the two.
"""
