"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

They run the operators, jobs and streams on the tables in `hazecast.schema.TABLE_SCHEMAS` with a fixed reporting date,
so results are reproducible. Each module's `_sql` counterpart holds the equivalent DuckDB queries used by the tests.
"""

from datetime import datetime, timezone

# The as-of timestamp for reports, and the run time of the nightly jobs that follow it.
AS_OF = datetime(2025, 4, 25, 12, tzinfo=timezone.utc)
RUN_TIME = datetime(2025, 4, 26, tzinfo=timezone.utc)
