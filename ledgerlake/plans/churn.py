"""Which active players are about to stop playing, learned from an earlier quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.staging import kept_players, kept_transactions
from ledgerlake.sources.tables import Ledger

CUTOFF = dt.date(2025, 10, 1)
# Players count as active for a year, and as lost after a quarter without a transaction.
ACTIVE_MONTHS, LOST_MONTHS = 12, 3
RECENT_MONTHS = (1, 3, 6)
FEATURES = ["txns", *[f"txns_{m}" for m in RECENT_MONTHS], "idle", "idle_share", "tenure"]


def activity_before(transactions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per player active in the year before ``cutoff``: last_txn_date, txns_12m, churned in the quarter after it, and features.

    Features only see transactions before the cutoff. Each is a sum or an extreme, so a busy player's rows combine early.
    """
    day, end = F.col("txn_date"), F.lit(cutoff)
    past = day < end
    seen = transactions.groupBy("player_id").agg(
        F.max(F.when(past, day)).alias("last_txn_date"), F.min(F.when(past, day)).alias("first_txn_date"),
        F.count_if(past & (day >= F.add_months(end, -ACTIVE_MONTHS))).alias("txns_12m"),
        *[F.count_if(past & (day >= F.add_months(end, -m))).alias(f"n_{m}") for m in RECENT_MONTHS],
        (F.count_if(~past & (day < F.add_months(end, LOST_MONTHS))) == 0).alias("churned"))
    idle, tenure = F.datediff(end, "last_txn_date"), F.datediff(end, "first_txn_date")
    return seen.where("txns_12m > 0").select(
        "player_id", "last_txn_date", "txns_12m", "churned", F.log1p("txns_12m").alias("txns"), *[F.log1p(f"n_{m}").alias(f"txns_{m}") for m in RECENT_MONTHS],
        F.log1p(idle).alias("idle"), (idle / tenure).alias("idle_share"), F.log1p(tenure).alias("tenure"))


def churn_scores(ledger: Ledger, cutoff: dt.date = CUTOFF) -> DataFrame:
    """player_id, last_txn_date, txns_12m, churned and churn_probability for each player active in the year before ``cutoff``.

    A logistic regression learns from the quarter before the cutoff who stopped then, and scores the players of today. Without
    any earlier activity to learn from, each probability is one half.
    """
    players = kept_players(ledger, ("id", "country")).select(F.col("id").alias("player_id"))
    transactions = kept_transactions(ledger, columns=("id", "player_id", "txn_date")).join(players, "player_id", "left_semi").select("player_id", "txn_date")
    month = cutoff.year * 12 + cutoff.month - 1 - LOST_MONTHS
    earlier = dt.date(month // 12, month % 12 + 1, cutoff.day)
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learned = assemble.transform(activity_before(transactions, earlier)).select("features", F.col("churned").cast("double").alias("label")).checkpoint()
    scored = assemble.transform(activity_before(transactions, cutoff))
    if learned.isEmpty():
        return scored.select("player_id", "last_txn_date", "txns_12m", "churned", F.lit(0.5).alias("churn_probability"))
    model = LogisticRegression(regParam=0.001).fit(learned)
    return model.transform(scored).select("player_id", "last_txn_date", "txns_12m", "churned", vector_to_array("probability")[1].alias("churn_probability"))
