"""Business rules shared across jobs."""

from datetime import timedelta

# How far back the daily merge looks for late-arriving data and corrections.
LOOKBACK = timedelta(days=3)

# A customer is active for this many calendar months after a purchase.
ACTIVE_MONTHS = 6

# The store id assigned to e-commerce sales.
ONLINE_STORE_ID = 0
