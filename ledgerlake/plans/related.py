"""Titles that share players.

Counting the players that two titles share means multiplying the table of players and titles with itself. Each task does
so for its own players, in blocks, and hands on one count per pair of titles. The rows that are shuffled therefore grow
with the titles and tasks, not with the pairs of titles that each player has bet on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import first_offered
from ledgerlake.schemas import OFFER_ORDER
from ledgerlake.sources.tables import Ledger

RELATED = 5
# Titles per block and players per product; a task holds the counts of at most HELD pairs of blocks, 16 MB each.
BLOCK, PLAYERS, HELD = 2048, 2048, 16


def shared_players(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(game_id, related_game_id, players) from ``titles``, each player's distinct titles; a title with itself counts its players."""
    places: dict[int, int] = {}
    counts: dict[tuple[int, int], np.ndarray] = {}

    def drain() -> Iterator[pd.DataFrame]:
        ids = np.array(list(places), np.int64)
        while counts:
            (a, b), block = counts.popitem()
            i, j = np.nonzero(block)
            yield pd.DataFrame({"game_id": ids[i + a * BLOCK], "related_game_id": ids[j + b * BLOCK], "players": block[i, j].astype(np.int64)})

    for batch in batches:
        for first in range(0, len(batch), PLAYERS):
            titles = batch["titles"].iloc[first:first + PLAYERS]
            known, which = np.unique(np.concatenate(titles.to_list()), return_inverse=True)
            place = np.array([places.setdefault(t, len(places)) for t in known.tolist()])[which]
            player = np.repeat(np.arange(len(titles)), titles.str.len())
            played = {}
            for a in np.unique(place // BLOCK).tolist():
                here = place // BLOCK == a
                played[a] = np.zeros((len(titles), BLOCK), np.float32)
                played[a][player[here], place[here] % BLOCK] = 1
            for a in played:
                for b in played:
                    if (a, b) not in counts and len(counts) == HELD:
                        yield from drain()
                    counts[a, b] = counts.get((a, b), 0) + (played[a].T @ played[b]).astype(np.int32)
    yield from drain()


def related_titles(ledger: Ledger, length: int = RELATED) -> DataFrame:
    """For each title, the others whose players overlap most with its own: shared players over the players of either.

    Only known titles take part; equal shares are ordered by the smaller title id.
    """
    bets = first_offered(ledger.games.select("id", "player_id", "game_id", *OFFER_ORDER), ("id",)).where("player_id IS NOT NULL")
    known = bets.join(ledger.games_map.select(F.col("id").alias("game_id")), "game_id", "left_semi")
    sets = known.groupBy("player_id").agg(F.collect_set("game_id").alias("titles")).select("titles")
    pairs = sets.mapInPandas(shared_players, "game_id long, related_game_id long, players long").groupBy("game_id", "related_game_id").agg(
        F.sum("players").alias("common_players"))
    # a title's own players stand in its pair with itself
    own = F.max(F.when(F.col("game_id") == F.col("related_game_id"), F.col("common_players")))
    pairs = pairs.select("*", *[own.over(Window.partitionBy(c)).alias(f"_{c}") for c in ("game_id", "related_game_id")]).where("game_id <> related_game_id")
    share = F.col("common_players") / (F.col("_game_id") + F.col("_related_game_id") - F.col("common_players"))
    best = Window.partitionBy("game_id").orderBy(F.desc("similarity"), "related_game_id")
    return pairs.withColumn("similarity", share).withColumn("position", F.row_number().over(best)).where(F.col("position") <= length).select(
        "game_id", "position", "related_game_id", "common_players", "similarity")


# Reference SQL (DuckDB) stating what the list returns; tests compare with it.
RELATED_TITLES_SQL = f"""WITH kept AS (
  SELECT player_id, game_id FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_month, line_no) AS rn FROM games) WHERE rn = 1),
played AS (SELECT DISTINCT player_id, game_id FROM kept WHERE player_id IS NOT NULL AND game_id IN (SELECT id FROM games_map)),
sizes AS (SELECT game_id, count(*) AS n FROM played GROUP BY game_id),
pairs AS (
  SELECT a.game_id, b.game_id AS related_game_id, count(*) AS common_players
  FROM played a JOIN played b ON a.player_id = b.player_id AND a.game_id <> b.game_id GROUP BY ALL),
shares AS (
  SELECT p.*, common_players / (s.n + r.n - common_players) AS similarity
  FROM pairs p JOIN sizes s ON s.game_id = p.game_id JOIN sizes r ON r.game_id = p.related_game_id)
SELECT * FROM (
  SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY similarity DESC, related_game_id) AS INTEGER) AS position,
         related_game_id, common_players, similarity FROM shares)
WHERE position <= {RELATED}"""
