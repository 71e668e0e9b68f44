"""Default dates for jobs.

Jobs take dates as arguments and never read the system clock, so runs are reproducible. The CLI passes
the current date unless overridden.
"""

from datetime import date

# Logical run date, treated as "today".
AS_OF = date(2025, 10, 1)

# Cutoff date for splitting history into earlier and later batches, or into training and holdout sets.
SPLIT_DAY = date(2025, 9, 15)
