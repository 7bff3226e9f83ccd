"""Default job parameters for the example scenario: the post-release outage on 4 March 2025.

Each default can be overridden through a keyword argument of the jobs that use it.
Any time parameter also accepts `now`.
"""

from types import MappingProxyType

WINDOW_START = "2025-03-04 10:00:00"
WINDOW_END = "2025-03-04 11:00:00"
SEGMENT = MappingProxyType(
    {"region": "EAST", "platform": "Aurel", "app_version": "3.10.0"}
)
AS_OF = "2025-03-05"
DRAFTED_AT = "2025-03-06 09:00"

# Ingestion-time cutoff of the last regular load.
LOADED_UNTIL = "2025-03-05 00:00"
BACKFILL_FIRST_DAY = "2025-03-04"
BACKFILL_LAST_DAY = "2025-03-05"

# Train/test split: models are trained on payments before this time and evaluated on the rest.
TRAINED_UNTIL = "2025-02-27 00:00"
