"""Default dates and thresholds, which callers can override."""

from datetime import datetime

# Start of the incremental load for a pot that has never been loaded.
LOAD_START = datetime(2024, 1, 1)

# Start of the archive load for a tag that has never been archived.
ARCHIVE_START = datetime(2020, 9, 21)

# Days of history per backfill run, and runs per invocation of a multi-run backfill.
BACKWARD_DAYS = 7
BACKWARD_RUNS = 20

# Pot voltage above which a reading counts as part of a surge (anode effect).
SURGE_VOLTS = 8.0

# The built-in queries use this fixed date as "today" instead of reading the system clock.
AS_OF = datetime(2024, 8, 15)

# The built-in models train on rows before this cutoff and score the rest.
TRAIN_UNTIL = datetime(2024, 6, 1)

# Alignment timestamp for the built-in grid extract, and the boundaries between its runs.
GRID_SYNC_TIME = datetime(2024, 4, 10, 6, 30, 7)
GRID_RUN_ENDS = (datetime(2024, 3, 1), datetime(2024, 8, 1))
