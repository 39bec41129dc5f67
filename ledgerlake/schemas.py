"""Fixed specifications of the seven ledger tables.

Every table has a declared schema; nothing is inferred. Offered tables (the
monthly exports) carry two bookkeeping columns, ``batch_month`` and
``line_no``, that give the offer order: the smallest ``(batch_month,
line_no)`` pair is the first offer of a key and the one a load keeps.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

OFFER_ORDER = ("batch_month", "line_no")

# Accepted value lists of the data checks.
ACCEPTED_COUNTRIES = ("DE", "FR", "IN", "RU", "UK", "US")
ACCEPTED_TIERS = ("premium", "standard", "vip")
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP", "RUB")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    limits: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    own_date: str | None = None

    @property
    def offered(self) -> bool:
        """True when the table arrives in monthly batches with an offer order."""
        return "batch_month" in self.column_names

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def data_columns(self) -> list[str]:
        """Columns other than the offer bookkeeping."""
        return [c for c in self.column_names if c not in OFFER_ORDER]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in self.columns))

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


_BATCH = (("batch_month", "date"), ("line_no", "bigint"))

PROVIDERS_MAP = TableSpec(
    "providers_map",
    (("id", "bigint"), ("provider_name", "string")),
    key=("id",),
    limits={"provider_name": 100},
)
GAMES_MAP = TableSpec(
    "games_map",
    (("id", "bigint"), ("game_name", "string"), ("provider_id", "bigint")),
    key=("id",),
    limits={"game_name": 100},
    foreign_keys=(ForeignKey("provider_id", "providers_map"),),
)
PLAYERS = TableSpec(
    "players",
    (("id", "bigint"), ("registration_date", "date"), ("registration_type", "string"),
     ("country", "string")) + _BATCH,
    key=("id",),
    limits={"registration_type": 20, "country": 2},
    own_date="registration_date",
)
CURRENCY_RATES = TableSpec(
    "currency_rates",
    (("date", "date"), ("currency", "string"), ("rate_to_usd", "decimal(18,6)")) + _BATCH,
    key=("date", "currency"),
    limits={"currency": 3},
    own_date="date",
)
DEPOSITS = TableSpec(
    "deposits",
    (("id", "bigint"), ("player_id", "bigint"), ("deposit_date", "date"), ("provider_id", "bigint"),
     ("amount", "decimal(18,2)"), ("currency", "string")) + _BATCH,
    key=("id",),
    limits={"currency": 3},
    foreign_keys=(ForeignKey("player_id", "players"), ForeignKey("provider_id", "providers_map")),
    own_date="deposit_date",
)
WITHDRAWALS = TableSpec(
    "withdrawals",
    (("id", "bigint"), ("player_id", "bigint"), ("withdrawal_date", "date"), ("provider_id", "bigint"),
     ("amount", "decimal(18,2)"), ("currency", "string")) + _BATCH,
    key=("id",),
    limits={"currency": 3},
    foreign_keys=(ForeignKey("player_id", "players"), ForeignKey("provider_id", "providers_map")),
    own_date="withdrawal_date",
)
GAMES = TableSpec(
    "games",
    (("id", "bigint"), ("player_id", "bigint"), ("game_date", "date"), ("amount", "decimal(18,2)"),
     ("currency", "string"), ("provider_id", "bigint"), ("game_id", "bigint")) + _BATCH,
    key=("id",),
    limits={"currency": 3},
    foreign_keys=(ForeignKey("player_id", "players"), ForeignKey("provider_id", "providers_map"),
                  ForeignKey("game_id", "games_map")),
    own_date="game_date",
)

# Load order: parents before children.
LOAD_ORDER = (PROVIDERS_MAP, GAMES_MAP, PLAYERS, CURRENCY_RATES, DEPOSITS, WITHDRAWALS, GAMES)
SPECS = {s.name: s for s in LOAD_ORDER}
OFFERED_TABLES = tuple(s.name for s in LOAD_ORDER if s.offered)
MAP_TABLES = tuple(s.name for s in LOAD_ORDER if not s.offered)

# The three money movements: kind tag, source table and its date column.
TRANSACTION_KINDS = (
    ("deposit", "deposits", "deposit_date"),
    ("withdrawal", "withdrawals", "withdrawal_date"),
    ("bet", "games", "game_date"),
)
