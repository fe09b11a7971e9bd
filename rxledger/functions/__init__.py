"""Column-level building blocks: parsing of staged text, names, dates and ids."""

from rxledger.functions.parsing import (
    days_between,
    first_int,
    full_name,
    lenient_double,
    lenient_int,
    luhn_npi_valid,
    money,
    month_index,
    round_half_up_int,
    service_month_end,
    service_month_start,
    strip_spaces,
    token_count,
    truncate_int,
    whole_number,
)

__all__ = [
    "days_between",
    "first_int",
    "full_name",
    "lenient_double",
    "lenient_int",
    "luhn_npi_valid",
    "money",
    "month_index",
    "round_half_up_int",
    "service_month_end",
    "service_month_start",
    "strip_spaces",
    "token_count",
    "truncate_int",
    "whole_number",
]
