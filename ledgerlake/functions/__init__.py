"""Scalar Column functions used by the models: money and calendar helpers."""

from ledgerlake.functions.money import (
    cast_date,
    cast_money,
    month_start,
    month_to_timestamp,
    net_usd,
    null_if_zero,
    round_money,
    to_usd,
    usd_amount,
    zero_if_null,
)

__all__ = [
    "cast_date",
    "cast_money",
    "month_start",
    "month_to_timestamp",
    "net_usd",
    "null_if_zero",
    "round_money",
    "to_usd",
    "usd_amount",
    "zero_if_null",
]
