"""Scalar column expressions shared by the billing operators."""

from billforge.functions.months import month_date, month_index, month_text, months_between_whole
from billforge.functions.text import (
    append_code,
    dollar_text,
    domain_suffixes,
    email_domain,
    yes_flag,
)

__all__ = [
    "append_code",
    "dollar_text",
    "domain_suffixes",
    "email_domain",
    "month_date",
    "month_index",
    "month_text",
    "months_between_whole",
    "yes_flag",
]
