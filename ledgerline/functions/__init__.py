"""Reusable column expressions."""

from ledgerline.functions.columns import (
    days_between,
    delivery_days,
    down,
    full_name,
    mean_of,
    money_mean,
    pay_days,
    ship_days,
    state_code,
    up,
    year_month,
)

__all__ = [
    "days_between",
    "delivery_days",
    "down",
    "full_name",
    "mean_of",
    "money_mean",
    "pay_days",
    "ship_days",
    "state_code",
    "up",
    "year_month",
]
