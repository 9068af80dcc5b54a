"""Entry points for every job: functions that take (spark, landing directory) and return a DataFrame.

A job that writes tables gets a new warehouse under `spark.checkpoint.dir`, and its result is read
back from there. Each module has a companion `_sql` module with independent reference implementations
in DuckDB SQL; the tests compare the two.
"""

from datetime import datetime, timezone

# Fixed defaults for the run timestamp and the time window, so that runs are reproducible.
RUN_TIME = datetime(2025, 10, 2, tzinfo=timezone.utc)
SINCE = datetime(2025, 9, 1, tzinfo=timezone.utc)
UNTIL = datetime(2025, 9, 5, tzinfo=timezone.utc)
