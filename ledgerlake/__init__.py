"""ledgerlake: a Spark engine for a multi-currency gaming ledger.

It keeps the first offered row of every key, converts deposits, withdrawals
and bets to US dollars at the last known exchange rate with exact decimal
arithmetic, summarises them by month and player country, runs the declared
data checks and writes the report datasets, all as DataFrame plans.
"""

__all__ = ["schemas"]
