"""Default date parameters for jobs.

Jobs never take dates from the system clock, so every run is reproducible. Scheduled runs pass
explicit dates; these defaults cover 2022 year-end reporting.
"""

from datetime import date, datetime

RUN_DATE = date(2022, 12, 26)
HISTORY_START = date(2021, 1, 1)

# The deals weekend, Thursday to Monday.
DEALS_FIRST_DAY = date(2022, 11, 24)
DEALS_LAST_DAY = date(2022, 11, 28)

# The first and last Sunday of the reporting year.
FIRST_WEEK = date(2022, 1, 2)
LAST_WEEK = date(2022, 12, 25)

# Run dates processed by the incremental jobs, including off-schedule runs and reruns.
WEEKLY_RUN_DATES = (
    date(2022, 12, 12),
    date(2022, 12, 19),
    date(2022, 12, 20),
    date(2022, 12, 26),
    date(2022, 12, 19),
)
MONTH_CLOSE_RUN_DATES = (
    date(2022, 11, 7),
    date(2022, 12, 5),
    date(2023, 1, 2),
    date(2022, 12, 5),
)
RELEASE_RUN_DATES = (
    date(2021, 4, 5),
    date(2021, 5, 3),
    date(2021, 6, 7),
    date(2021, 7, 5),
    date(2021, 8, 2),
    date(2021, 9, 6),
)
USAGE_RUN_DATES = (
    date(2022, 12, 19),
    date(2022, 12, 26),
    date(2023, 1, 2),
    date(2023, 1, 3),
    date(2022, 12, 19),
)

# Inclusive (start, end) date ranges; None means unbounded.
USAGE_BACKFILL_WEEKS = (None, date(2022, 12, 11))
CONTENT_REFRESH_RANGES = (
    (None, date(2022, 11, 23)),
    (DEALS_FIRST_DAY, DEALS_LAST_DAY),
    (date(2022, 11, 29), None),
    (DEALS_FIRST_DAY, DEALS_LAST_DAY),
)

# Pageview batches as half-open [start, end) load time ranges; None means unbounded.
PAGEVIEW_LOADS = (
    (None, datetime(2022, 11, 26)),
    (datetime(2022, 11, 26), datetime(2022, 12, 10)),
    (datetime(2022, 12, 10), None),
    (datetime(2022, 11, 26), datetime(2022, 12, 10)),
)
LATE_REFRESH_CUTOFFS = (datetime(2022, 12, 1), None)

# Inclusive training data cutoff for each model.
LAPSE_CUTOFF = date(2022, 11, 27)
PROPENSITY_CUTOFF = date(2022, 9, 25)
CLICK_MODEL_CUTOFF = date(2022, 9, 25)
