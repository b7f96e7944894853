"""Default values for job parameters."""

from datetime import UTC, datetime, timedelta

# Fixed instead of wall-clock time so that reruns are deterministic. Schedulers pass their own.
RUN_AT = datetime(2025, 3, 31, tzinfo=UTC)

# Maximum number of candidates per served list, and the list's TTL after publishing.
LIST_CAP = 200
LIFETIME = timedelta(days=30)

# Number of top-ranked candidates a user sees without scrolling.
PAGE_SIZE = 10

# Default product and model for single-product and single-model jobs.
MAIN_PRODUCT = "related_songs"
MAIN_MODEL = "colisten"
