"""Column expressions shared by the models: exact rounding, local time, calendars."""

from marketlens.functions.calendar import (
    days_between,
    local_time,
    month_start,
    months_between_calendar,
    quarter_start,
    week_start_sunday,
)
from marketlens.functions.counting import distinct_in_small_group, first_of_each
from marketlens.functions.rounding import (
    exact_mean,
    money,
    round_money,
    round_ratio,
    unrounded_ratio,
)

__all__ = [
    "days_between",
    "distinct_in_small_group",
    "exact_mean",
    "first_of_each",
    "local_time",
    "money",
    "month_start",
    "months_between_calendar",
    "quarter_start",
    "round_money",
    "round_ratio",
    "unrounded_ratio",
    "week_start_sunday",
]
