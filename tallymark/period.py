"""Default reporting period for queries."""

from datetime import date

FIRST_DAY = date(2026, 3, 1)
MONTH_ENDS = (
    date(2026, 3, 31),
    date(2026, 4, 30),
    date(2026, 5, 31),
    date(2026, 6, 30),
)
PREVIOUS_CLOSE, AS_OF = MONTH_ENDS[-2:]
