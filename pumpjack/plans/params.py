"""Default reporting parameters of the jobs.  Callers pass their own values."""

# Reporting instant: link state, "last 24 hours" and history bounds are taken at it.
AS_OF = "2025-09-29 00:00:00"
# Landing watermark of the incremental extract.
WATERMARK = "2025-09-20 00:00:00"
# Day of the newest-value-per-tag extract.
TAG_DAY = "2025-09-15"
# Upsert example: target holds readings before UPSERT_TARGET_END, the batch those from
# UPSERT_BATCH_START on (the overlap exercises updates).
UPSERT_TARGET_END = "2025-09-15 00:00:00"
UPSERT_BATCH_START = "2025-09-10 00:00:00"
# Backfill example range (inclusive dates).
BACKFILL_START = "2025-09-10"
BACKFILL_END = "2025-09-12"
