"""Default reporting periods for the predefined queries: eight weeks of history, followed by the live feed."""

from datetime import date

from tillflow.functions.times import DAY, utc_midnight

WEEK = 7 * DAY

FIRST_DAY = date(2025, 3, 3)
LAST_DAY = date(2025, 4, 27)

FEED_START = utc_midnight(LAST_DAY + DAY)
LAST_WEEK_START = FEED_START - WEEK
TRAINING_CUTOFF = FEED_START - 2 * WEEK

# Start timestamps of the live feed's second and third days.
FEED_DAY_STARTS = (FEED_START + DAY, FEED_START + 2 * DAY)
