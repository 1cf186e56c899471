"""Predefined queries over a data folder, each called as `query(spark, data_dir)`.

Queries are thin wrappers that pass the folder's tables to the rest of the library. Those that write
output also accept an `output_dir`; if it is omitted, they write to a new folder under
`spark.checkpoint.dir` and log its path.

Most modules have a companion `*_sql` module with a reference implementation in DuckDB SQL. The
tests compare the results of the two.
"""
