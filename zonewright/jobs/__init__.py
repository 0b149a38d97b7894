"""Jobs for a sales-lead warehouse sourced from a CRM, a legacy CRM and a marketing tool.

Every job is a function ``(spark, data_dir, ...) -> DataFrame``, where ``data_dir`` contains the raw tables as
``<table>.parquet``. All other parameters are optional, and four have the same meaning across jobs:

``environment``
    Where the job writes its tables. Defaults to a trial run in a new warehouse.
``loads``
    The loads to run, in order. Defaults to a backfill of the landing history.
``load``
    The single load that a report covers.
``interval``
    How often a streaming job polls for new files. By default it processes the available files and stops.

Each job has a ``.sql`` file of the same name with a reference query that the tests compare its output against.
"""
