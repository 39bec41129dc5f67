"""The staging models and the mart as named views that follow the stored tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlake.plans import marts, staging
from ledgerlake.sources.tables import Ledger
from ledgerlake.sources.warehouse import RawWarehouse

MODELS = {
    "stg_players": staging.stg_players,
    "stg_providers_map": staging.stg_providers_map,
    "stg_games_map": staging.stg_games_map,
    "stg_currency_rates": staging.stg_currency_rates,
    "stg_deposits": staging.stg_deposits,
    "stg_withdrawals": staging.stg_withdrawals,
    "stg_games": staging.stg_games,
    "monthly_summary": marts.monthly_summary,
}
# The session setting that names the warehouse whose tables the views show.
PUBLISHED = "ledgerlake.views.warehouse"


def publish_views(spark: SparkSession, stored: Ledger) -> list[str]:
    """Register the seven staging models and the mart as temporary views over fixed tables."""
    for name, build in MODELS.items():
        build(stored).createOrReplaceTempView(name)
    spark.conf.unset(PUBLISHED)
    return list(MODELS)


def publish_warehouse(warehouse: RawWarehouse) -> list[str]:
    """Publish the views over a warehouse; from then on each load of this session into it renews them."""
    names = publish_views(warehouse.spark, warehouse.ledger())
    warehouse.spark.conf.set(PUBLISHED, warehouse.root)
    return names


def follow_load(warehouse: RawWarehouse) -> None:
    """Renew the views after a load, if they show this warehouse."""
    if warehouse.spark.conf.get(PUBLISHED, None) == warehouse.root:
        publish_warehouse(warehouse)
