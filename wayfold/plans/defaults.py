"""Default report dates, used when the caller does not specify one."""

from datetime import date

# The reporting date for single-day marts.
RUN_DAY = date(2022, 5, 1)

# The first day that backtests and predictions treat as the future.
CUTOFF_DAY = date(2022, 5, 1)

# The first day of the activity forecast horizon.
FORECAST_START = date(2022, 5, 18)
