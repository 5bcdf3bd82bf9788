"""Runnable jobs that read their inputs, write any outputs and return a result.

Every public function in these modules is also a CLI command. Most take a ``data_dir`` containing
the Parquet tables defined in :mod:`rainledger.sources.tables`. Jobs that write files take an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with the DuckDB reference queries used by the tests.
"""
