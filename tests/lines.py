"""Builders of small delivered season-total lines for unit tests (made-up players)."""

from datetime import datetime

from courtside.columns import TOTALS_COLUMNS
from courtside.sources.tables import TOTALS_SCHEMA

BASE_TIME = datetime(2024, 7, 1, 12, 0, 0)


def line(seas_id, player, season, tm, g="20", mp="400", pts="100", fga="80", fta="20", player_id=None,
         created_at=BASE_TIME, **stats):
    values = {c: "0" for c in TOTALS_COLUMNS}
    values.update({"seas_id": seas_id, "season": season, "player_id": player_id if player_id is not None else seas_id,
                   "player": player, "tm": tm, "g": g, "mp": mp, "pts": pts, "fga": fga, "fta": fta,
                   "lg": "PBL", "created_at": created_at})
    values.update(stats)
    return tuple(values[c] for c in TOTALS_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, TOTALS_SCHEMA)
