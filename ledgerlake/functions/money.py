"""Exact money arithmetic on decimal columns.

Rates are units of the local currency per one US dollar, so a USD amount is
the local amount *divided* by the rate. All arithmetic stays in decimals;
doubles would round some half-cent cases the wrong way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"
USD_ROW = "decimal(25,2)"
USD_TOTAL = "decimal(38,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_zero(rate) -> Column:
    """A zero rate becomes NULL, so that it converts nothing."""
    return F.nullif(_col(rate), F.lit(0).cast(RATE))


def to_usd(amount, rate) -> Column:
    """Unrounded USD value: amount / rate; NULL for a NULL or zero rate."""
    return F.try_divide(_col(amount), null_if_zero(rate))


def round_money(x) -> Column:
    """Round to cents, halves away from zero (``round``, not ``bround``)."""
    return F.round(_col(x), 2)


def usd_amount(amount, rate) -> Column:
    """Per-row USD amount in cents precision, as ``decimal(25,2)``."""
    return round_money(to_usd(amount, rate)).cast(USD_ROW)


def zero_if_null(x) -> Column:
    return F.coalesce(_col(x), F.lit(0))


def net_usd(deposits, withdrawals) -> Column:
    """Deposits minus withdrawals, each defaulted to 0 first; bets play no part. May be negative."""
    return zero_if_null(deposits) - zero_if_null(withdrawals)


def month_start(d) -> Column:
    """First day of the month as a DATE (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(d), "month")


def month_to_timestamp(d) -> Column:
    """Month as a midnight timestamp without zone, for a chart time axis."""
    return _col(d).cast("timestamp_ntz")


def cast_date(x) -> Column:
    return _col(x).cast("date")


def cast_money(x) -> Column:
    return _col(x).cast(MONEY)
