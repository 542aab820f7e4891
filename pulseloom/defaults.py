"""Default timestamps. Jobs never read the system clock, so reruns are deterministic."""

from datetime import UTC, datetime

# Reference time for ages, lookback windows and streaks.
AS_OF = datetime(2026, 2, 28, tzinfo=UTC)

# Reference time for the daily run, which first ingests the days still pending in the streams.
DAILY_RUN_AS_OF = datetime(2026, 3, 5, tzinfo=UTC)

# Models are trained on rows before this time and evaluated on rows at or after it.
TRAINING_CUTOFF = datetime(2026, 2, 14, tzinfo=UTC)
