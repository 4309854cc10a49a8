"""Default dates for the jobs, based on the fleet snapshot of 1 February 2024.

Jobs take their dates as arguments so that results do not depend on wall-clock time. The CLI
passes the current time as `now` unless overridden.
"""

from datetime import date, datetime

SNAPSHOT_TIME = datetime(2024, 2, 1, 12)

MAX_FULL_DATE = date(2024, 1, 15)
BACKLOG_END = datetime(2024, 1, 10)
BATCHED_PURGE_END = datetime(2024, 1, 16, 1)
FIRST_ROLLUP_END = datetime(2024, 1, 9, 12)
DURATION_HOLDOUT_START = datetime(2024, 1, 22)
RISK_HOLDOUT_START = datetime(2024, 1, 18)
