"""End-to-end jobs over a folder of input tables.

Each public job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with declared schemas and returns a DataFrame; the ``run_*``
jobs also write their outputs to a folder given by the caller.
"""
