"""Default reporting period for the folder queries."""

from datetime import UTC, date, datetime

YEAR = 2024
AS_OF = datetime(2025, 1, 1, tzinfo=UTC)
AS_OF_DATE = AS_OF.date()
MID_YEAR_INSTANT = datetime(2024, 7, 1, tzinfo=UTC)
MID_YEAR = MID_YEAR_INSTANT.date()
LAST_QUARTER = date(2024, 10, 1)
STOCK_DATE = date(2024, 11, 30)
MONITORING_START = datetime(2024, 12, 2, tzinfo=UTC)
MONITORING_END = datetime(2025, 1, 2, tzinfo=UTC)
