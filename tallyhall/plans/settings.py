"""Election settings shared by the plans."""

from datetime import UTC, datetime

SEED = 42

POLLS_OPEN = datetime(2026, 5, 10, 6, tzinfo=UTC)
POLLS_CLOSE = datetime(2026, 5, 10, 20, tzinfo=UTC)
PROJECTION_TIME = datetime(2026, 5, 10, 12, tzinfo=UTC)
FORECAST_TIME = datetime(2026, 5, 10, 16, tzinfo=UTC)
