"""Default reporting periods for jobs. The dates are fixed so that results are reproducible."""

from datetime import date

# The as-of date for recency calculations and the calendar's range.
REPORTING_DAY = date(2024, 3, 1)
# The first day of the last full month, which models hold out and predict.
LAST_MONTH_START = date(2024, 2, 1)
# The start of the one-year lookback period before the reporting day.
HISTORY_START = date(2023, 3, 1)
