"""Generic operators against brute-force versions, and each check on a dirty input."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import money
from ledgerlake.operators.asof import asof_join, daily_fill
from ledgerlake.operators.dedup import first_offered, insert_if_absent
from ledgerlake.operators.ordering import ordered_position
from ledgerlake.operators.quality import (
    check_accepted_values,
    check_non_negative,
    check_not_null,
    check_relationships,
    check_unique,
    duplicate_groups,
)

BASE = dt.date(2023, 1, 1)


def _random_series(seed: int):
    rnd = random.Random(seed)
    rates, seen = [], set()
    for _ in range(60):
        key = (rnd.choice(["EUR", "RUB", "rub", "GBP"]), BASE + dt.timedelta(days=rnd.randrange(90)))
        if key in seen:
            continue
        seen.add(key)
        value = rnd.choice([None, Decimal("0.000000"), Decimal(rnd.randrange(1, 10**8)) / 10**6])
        rates.append((key[0], key[1], value))
    txns = []
    for i in range(300):
        cur = rnd.choice(["EUR", "RUB", "rub", "GBP", "USD", None, "EUR "])
        day = None if rnd.random() < 0.05 else BASE + dt.timedelta(days=rnd.randrange(-10, 120))
        txns.append((i, cur, day))
    return rates, txns


def _brute_asof(rates, txns):
    out = {}
    for i, cur, day in txns:
        best = None
        for c, d, v in rates:
            if cur is not None and day is not None and c == cur and d <= day and (best is None or d > best[0]):
                best = (d, v)
        out[i] = best or (None, None)
    return out


def test_asof_join_matches_brute_force(spark):
    for seed in (1, 2, 3):
        rates, txns = _random_series(seed)
        right = spark.createDataFrame(rates, "currency string, date date, rate decimal(18,6)")
        left = spark.createDataFrame(txns, "id int, currency string, txn_date date").repartition(5)
        for limit in (10**6, 0):  # broadcast and shuffle plans
            joined = asof_join(left, right, ["currency"], "txn_date", "date", ["rate"], broadcast_rows=limit)
            got = {r["id"]: (r["rate_date"], r["rate"]) for r in joined.collect()}
            assert joined.count() == len(txns)
            assert got == _brute_asof(rates, txns)


def test_asof_join_empty_right_keeps_left(spark):
    left = spark.createDataFrame([(1, "EUR", BASE)], "id int, currency string, txn_date date")
    right = spark.createDataFrame([], "currency string, date date, rate decimal(18,6)")
    rows = asof_join(left, right, ["currency"], "txn_date", "date", ["rate"]).collect()
    assert [(r["id"], r["rate_date"], r["rate"]) for r in rows] == [(1, None, None)]


def test_daily_fill_carries_each_rate_until_the_next(spark):
    right = spark.createDataFrame([("EUR", BASE, 1), ("EUR", BASE + dt.timedelta(days=3), 2)],
                                  "currency string, date date, v int")
    rows = daily_fill(right, ["currency"], "date", ["v"], BASE + dt.timedelta(days=5)).orderBy("day").collect()
    assert [(r["day"] - BASE).days for r in rows] == [0, 1, 2, 3, 4, 5]
    assert [r["v"] for r in rows] == [1, 1, 1, 2, 2, 2]


def _offers(seed: int):
    rnd = random.Random(seed)
    rows = []
    for line in range(400):
        batch = BASE.replace(month=rnd.randrange(1, 6))
        rows.append((rnd.randrange(60), rnd.randrange(1000), batch, line))
    rows += rows[:30]  # repeated lines: exact copies
    return rows


def test_first_offered_is_smallest_offer_and_partition_independent(spark):
    rows = _offers(7)
    schema = "id int, value int, batch_month date, line_no bigint"
    expected = {}
    for r in rows:
        if r[0] not in expected or (r[2], r[3]) < (expected[r[0]][2], expected[r[0]][3]):
            expected[r[0]] = r
    for parts in (1, 3, 11):
        df = spark.createDataFrame(rows, schema).repartition(parts)
        got = {r["id"]: tuple(r) for r in first_offered(df, ["id"]).collect()}
        assert got == expected


def test_insert_if_absent_never_updates_and_is_idempotent(spark):
    schema = "id int, value int, batch_month date, line_no bigint"
    stored = spark.createDataFrame([(1, 10, BASE, 1)], schema)
    offered = spark.createDataFrame([(1, 99, BASE, 0), (2, 20, BASE, 2), (2, 21, BASE, 3)], schema)
    new = insert_if_absent(stored, offered, ["id"])
    assert [tuple(r) for r in new.collect()] == [(2, 20, BASE, 2)]
    assert insert_if_absent(stored.unionByName(new), offered, ["id"]).count() == 0


def test_ordered_position_matches_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(BASE.replace(month=rnd.randrange(1, 13)), rnd.choice(["DE", "de", " FR", "GB", None]), i)
            for i in range(200)]
    rows = list({(m, c): (m, c, i) for m, c, i in rows}.values())
    df = spark.createDataFrame(rows, "month date, country string, i int")
    got = [(r["position"], r["month"], r["country"]) for r in
           ordered_position(df, "month", [F.col("country").asc_nulls_last()]).collect()]
    expected = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    assert got == [(p, m, c) for p, (m, c, _) in enumerate(expected, start=1)]


def test_not_null_and_unique_on_dirty_ids(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,)], "id int")
    assert check_not_null(df, "id").count() == 2
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [(1, 2)]


def test_accepted_values_on_dirty_countries(spark):
    df = spark.createDataFrame([("DE",), ("GB",), ("GB",), ("de",), (None,)], "country string")
    got = {tuple(r) for r in check_accepted_values(df, "country", ["DE", "FR", "IN", "RU", "UK", "US"]).collect()}
    assert got == {("GB", 2), ("de", 1)}


def test_relationships_on_dirty_children(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "id int")
    assert check_relationships(child, "k", parent).count() == 2


def test_non_negative_on_dirty_values(spark):
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0"),), (None,)], "v decimal(38,2)")
    assert [r["value"] for r in check_non_negative(df, "v").collect()] == [Decimal("-0.01")]


def test_grain_check_counts_null_keys(spark):
    df = spark.createDataFrame([(BASE, "DE"), (BASE, "DE"), (BASE, None), (BASE, None), (BASE, "US")],
                               "month date, country string")
    got = {(r["country"], r["n"]) for r in duplicate_groups(df, ["month", "country"]).collect()}
    assert got == {("DE", 2), (None, 2)}


def test_casts_keep_days_and_cents(spark):
    row = spark.sql("SELECT timestamp'2024-02-29 23:59:59' AS seen, '1.005' AS text, date'2024-02-01' AS month").select(
        money.cast_date("seen"), money.cast_money("text"), money.month_to_timestamp("month")).first()
    assert tuple(row) == (dt.date(2024, 2, 29), Decimal("1.01"), dt.datetime(2024, 2, 1))
