"""Column names shared by the operators.

The delivered season-total file carries 36 columns; the cleaning rules, the
per-36 rates and the clustering features are fixed lists of those names.
"""

# Columns of a delivered season-total line, in delivery order.
TOTALS_COLUMNS = [
    "seas_id", "season", "player_id", "player", "birth_year", "pos", "age",
    "experience", "lg", "tm", "g", "gs", "mp", "fg", "fga", "fg_percent",
    "x3p", "x3pa", "x3p_percent", "x2p", "x2pa", "x2p_percent",
    "e_fg_percent", "ft", "fta", "ft_percent", "orb", "drb", "trb", "ast",
    "stl", "blk", "tov", "pf", "pts", "created_at",
]

# Stat and rate columns that the cleaning step reads as doubles.
NUMERIC_TOTALS = [
    "g", "gs", "mp", "fg", "fga", "fg_percent", "x3p", "x3pa", "x3p_percent",
    "x2p", "x2pa", "x2p_percent", "e_fg_percent", "ft", "fta", "ft_percent",
    "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]

# Whole-number count columns checked by the validation rules.
COUNT_COLUMNS = [
    "g", "gs", "mp", "fg", "fga", "x3p", "x3pa", "x2p", "x2pa", "ft", "fta",
    "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts",
]

# Box-score stats expressed per 36 minutes in the metrics table.
PER36_STATS = ["pts", "trb", "ast", "stl", "blk", "tov", "fga", "fta", "fg", "ft"]

# The seven clustering features, in vector order.
FEATURES = [
    "pts_per_36_min", "trb_per_36_min", "ast_per_36_min", "stl_per_36_min",
    "blk_per_36_min", "tov_per_36_min", "ts_pct_calc",
]

# Columns of the derived metrics table.
METRICS_COLUMNS = (
    ["seas_id", "player_id", "player", "season", "tm", "pos", "g", "mp", "pts", "fga", "fta"]
    + [f"{s}_per_36_min" for s in PER36_STATS]
    + ["ts_pct_calc", "mp_per_game", "pts_per_game"]
)

# Advanced-metrics columns read as doubles.
ADVANCED_METRICS = [
    "g", "mp", "per", "x3par", "ftr", "orb_pct", "drb_pct", "trb_pct",
    "ast_pct", "stl_pct", "blk_pct", "tov_pct", "usg_pct", "ows", "dws", "ws",
    "ws_48", "obpm", "dbpm", "bpm", "vorp",
]

# Marker of a traded player's whole-season line.
TOTAL_MARKER = "TOT"
