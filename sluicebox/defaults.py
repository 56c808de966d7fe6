"""Business constants and default reference timestamps for jobs."""

from datetime import datetime, timedelta, timezone

# The shop id assigned to an order when shop mapping fails, and the range of valid shop ids.
SENTINEL_SHOP_ID = 999
ACCEPTED_SHOP_IDS = range(1, 51)
# The database default for orders that do not specify a shop.
DEFAULT_SHOP_ID = 1

# Order versions are consolidated in windows based on the order's creation time.
ORDER_WINDOW = timedelta(minutes=10)
ALLOWED_LATENESS = timedelta(minutes=10)
MESSAGES_PER_BATCH = 1000
PREVIEW_ROWS = 20
HEARTBEAT_INTERVAL = timedelta(seconds=30)

# Orders older than this are late under the core rules and are excluded from the curated table.
MAX_ORDER_AGE = timedelta(hours=1)
PAYMENT_GRACE = timedelta(minutes=10)
DUPLICATE_SUBMISSION_GAP = timedelta(seconds=1)
FRESHNESS_LIMIT = timedelta(minutes=5)

# A second counts as a burst when it reaches both this order count and this multiple of the baseline rate.
BURST_ORDERS = 15
BURST_FACTOR = 5

# Jobs over stored tables use fixed reference times so that reruns are deterministic.
AS_OF = datetime(2024, 1, 1, 12, tzinfo=timezone.utc)
EXPORT_TIME = datetime(2024, 1, 1, 10, tzinfo=timezone.utc)
RESTART_TIME = datetime(2024, 1, 1, 11, tzinfo=timezone.utc)
TRAINING_END = datetime(2024, 1, 1, tzinfo=timezone.utc)
