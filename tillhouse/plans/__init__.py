"""Jobs that connect operators to source feeds and a data lake.

Every job is a function ``(spark, data_dir, root=None, ...) -> DataFrame``. ``data_dir`` contains
the feeds, either as ``<table>.parquet`` or as a lake's bronze zone, and ``root`` is the lake path.
Silver and gold tables are read from the lake if they exist and derived from the feeds otherwise.
Without a root, jobs write to a temporary lake in the cluster's checkpoint directory.
"""

from datetime import date

# Default reporting date for the jobs: the last day of the fiscal year.
REPORT_DATE = date(2026, 6, 30)
