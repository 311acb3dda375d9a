"""Default project and dates for the built-in jobs. Dates can be overridden by keyword argument."""

from datetime import date, datetime

# Used only by jobs without parameters. Jobs that accept a project require it explicitly.
MAIN_PROJECT = "CORE"

# Watermark of the previous export; later activity has not been exported yet.
LAST_EXPORT = datetime(2024, 10, 1)

# Reference time for ages and due dates. A fixed value keeps reports reproducible.
REPORT_TIME = datetime(2025, 1, 1)

# Inclusive bounds of the reporting period.
FIRST_DAY = date(2021, 1, 1)
LAST_DAY = date(2024, 12, 31)

# As-of time for point-in-time reports. Models train on earlier data and are evaluated on later data.
YEAR_START = datetime(2024, 1, 1)
