"""Column expressions shared by the jobs."""

from cohortlab.functions.dates import (
    add_days_to_day_key,
    date_to_day_key,
    day_key_to_date,
    first_of_month,
    month_number,
    month_text,
    parse_report_date,
)
from cohortlab.functions.numbers import half_up_percent, plain_decimal, plain_whole_day
from cohortlab.functions.status import STATUS_PRIORITY, status_name, status_rank

__all__ = [
    "STATUS_PRIORITY",
    "add_days_to_day_key",
    "date_to_day_key",
    "day_key_to_date",
    "first_of_month",
    "half_up_percent",
    "month_number",
    "month_text",
    "parse_report_date",
    "plain_decimal",
    "plain_whole_day",
    "status_name",
    "status_rank",
]
