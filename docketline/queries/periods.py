"""Default query dates for the reporting period ending in February 2025."""

from datetime import date, datetime

REPORTING_TIME = datetime(2025, 3, 1)
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 2, 28)
FIRST_SNAPSHOT = date(2024, 2, 1)
LAST_SNAPSHOT = date(2025, 3, 1)

AUDIT_TIME = datetime(2025, 1, 1)

# Timestamp of the prior master snapshot and cutoff for the subsequent merge.
PRIOR_MASTER_TIME = datetime(2025, 2, 1)
INTERIM_MERGE_TIME = datetime(2025, 3, 15)

# A week in which a publisher sent incorrect updates (end exclusive).
FAULTY_RUN_START = datetime(2025, 2, 10)
FAULTY_RUN_END = datetime(2025, 2, 17)

# When the pending case files are loaded, partway through the queue's deliveries.
LOAD_TIME = datetime(2025, 5, 15)

# Judgments up to this cutoff are old enough for any appeal to have been filed.
APPEALS_KNOWN_UNTIL = datetime(2024, 12, 1)

FIRST_FORECAST_WEEK = date(2025, 1, 6)
FORECAST_WEEKS = 7
