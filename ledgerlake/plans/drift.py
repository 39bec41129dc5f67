"""How the amounts of each monthly delivery differ from those of the delivery before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Ledger

AMOUNT_TABLES = ("deposits", "withdrawals", "games")
# Amounts are put in order within bands this wide, so no task sorts all amounts of a currency.
BAND_WIDTH = 1000


def delivery_drift(ledger: Ledger) -> DataFrame:
    """Per table, delivery and currency: how many amounts it and the delivery before have, and how far apart they lie.

    ``distance`` is the greatest difference, over all values, between the shares of amounts up to that value (the
    two-sample Kolmogorov-Smirnov distance): near 1 for an export in wrong units, NULL if a currency is missing from
    either delivery. Offered lines count once however often they were delivered, those without an amount not at all.
    """
    cells, deliveries = [], []
    for table in AMOUNT_TABLES:
        name, df = F.lit(table).alias("table_name"), ledger.table(table)
        lines = df.where("amount is not null").select("batch_month", "line_no", "currency", "amount").distinct()
        cells.append(lines.groupBy("batch_month", "currency", "amount").agg(F.count("*").alias("n")).select(name, "*"))
        deliveries.append(df.select("batch_month").distinct().select(name, "*"))
    in_turn = Window.partitionBy("table_name").orderBy("batch_month")  # one row per delivery
    deliveries = reduce(DataFrame.unionByName, deliveries).select(
        "table_name", "batch_month", F.lag("batch_month").over(in_turn).alias("before"), F.lead("batch_month").over(in_turn).alias("after"))
    # each amount counts in its own delivery and, as what went before, in the next
    roles = F.inline(F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("batch_month")).alias("month"), F.col("n").alias("now"), F.lit(0).cast("long").alias("was")),
        F.struct(F.col("after").alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("was"))))
    group = ["table_name", "month", "currency"]
    band = F.floor(F.col("amount") / BAND_WIDTH).alias("band")
    amounts = (reduce(DataFrame.unionByName, cells).join(deliveries, ["table_name", "batch_month"])
               .select("table_name", "currency", "amount", band, roles).where("month is not null")
               .groupBy(*group, "band", "amount").agg(F.sum("now").alias("now"), F.sum("was").alias("was")))
    whole, up_to = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("band")
    bands = amounts.groupBy(*group, "band").agg(F.sum("now").alias("now"), F.sum("was").alias("was")).select(
        *[F.col(c).alias(f"of_{c}") for c in (*group, "band")],
        *[(F.sum(c).over(up_to) - F.col(c)).alias(f"{c}_below") for c in ("now", "was")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("now", "was")])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*group, "band")])
    in_band = Window.partitionBy(*group, "band").orderBy("amount")
    now, was = ((F.sum(c).over(in_band) + F.col(f"{c}_below")) / F.nullif(F.col(f"{c}_all"), F.lit(0)) for c in ("now", "was"))
    placed = amounts.join(bands, same).select(*group, "now_all", "was_all", F.abs(now - was).alias("apart"))
    return placed.groupBy(*group).agg(F.max("now_all").alias("amounts"), F.max("was_all").alias("previous_amounts"), F.max("apart").alias("distance")).select(
        "table_name", F.col("month").alias("batch_month"), "currency", "amounts", "previous_amounts", "distance")


# Reference SQL (DuckDB) stating what the comparison returns; tests compare with it.
DELIVERY_DRIFT_SQL = f"""WITH lines AS (
  {' UNION ALL '.join(f"SELECT DISTINCT '{t}' AS table_name, batch_month, line_no, currency, amount FROM {t}" for t in AMOUNT_TABLES)}),
deliveries AS (
  SELECT table_name, batch_month, lag(batch_month) OVER (PARTITION BY table_name ORDER BY batch_month) AS before
  FROM (SELECT DISTINCT table_name, batch_month FROM lines)),
compared AS (
  SELECT d.table_name, d.batch_month, l.currency, l.amount, CAST(l.batch_month = d.batch_month AS INTEGER) AS now
  FROM deliveries d JOIN lines l ON l.table_name = d.table_name AND (l.batch_month = d.batch_month OR l.batch_month = d.before)
  WHERE d.before IS NOT NULL AND l.amount IS NOT NULL),
counted AS (
  SELECT *, sum(now) OVER whole AS n, sum(1 - now) OVER whole AS p, sum(now) OVER up_to AS n_to, sum(1 - now) OVER up_to AS p_to
  FROM compared WINDOW whole AS (PARTITION BY table_name, batch_month, currency), up_to AS (PARTITION BY table_name, batch_month, currency ORDER BY amount))
SELECT table_name, batch_month, currency, CAST(max(n) AS BIGINT) AS amounts, CAST(max(p) AS BIGINT) AS previous_amounts,
       max(abs(CAST(n_to AS DOUBLE) / nullif(n, 0) - CAST(p_to AS DOUBLE) / nullif(p, 0))) AS distance
FROM counted GROUP BY ALL"""
