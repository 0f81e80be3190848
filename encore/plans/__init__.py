"""The jobs. Each module exposes DataFrame-to-DataFrame functions and `*_job(spark, tables)`
forms that read a folder of input tables; SQL statements beside them state the same results
for DuckDB and are used by the tests."""
