"""Football constants shared by the plans.

Everything league-specific lives here so the operators stay generic.
"""

# First season the game table covers.
FIRST_SEASON = 2000

# Playoff round labels as written in schedules and odds, and the week number
# each round gets before the season in which the regular season grew to 18
# weeks; from that season on every round is one week later.
PLAYOFF_WEEKS = {
    "Wildcard": 18,
    "WildCard": 18,
    "Division": 19,
    "Conference": 20,
    "Superbowl": 21,
    "SuperBowl": 21,
}
LONG_SEASON_FROM = 2021

# Last regular-season week before and from LONG_SEASON_FROM.
REGULAR_WEEKS_SHORT = 17
REGULAR_WEEKS_LONG = 18

# Score smoothing: five-row moving average, blend weight of the current score.
SCORE_WINDOW = 5
SCORE_ALPHA = 0.4

# Dynamic-span smoothing of weekly play efficiency: the span is the week
# number with this floor.
SPAN_FLOOR = 10

# Team codes rewritten in the play data before it meets the game table.
TEAM_CODE_FIXES = {"LA": "LAR"}

# Value of team_favorite_id for a game without a favourite.
PICK = "PICK"

# The four play-efficiency series: name, play flag, team column.
EPA_SERIES = [
    ("rushing_offense", "rush_attempt", "posteam"),
    ("passing_offense", "pass_attempt", "posteam"),
    ("rushing_defense", "rush_attempt", "defteam"),
    ("passing_defense", "pass_attempt", "defteam"),
]

# Quantities compared home against away, as (home column, away column,
# delta column).
GAME_PAIRS = [
    ("elo_home_pre", "elo_away_pre", "matchup_h_a_delta_elo_pre"),
    ("home_qb_value_pre", "away_qb_value_pre", "matchup_h_a_delta_qb_value_pre"),
    ("home_qb_adj", "away_qb_adj", "matchup_h_a_delta_qb_adj"),
    ("home_wins", "away_wins", "matchup_h_a_delta_wins"),
    ("home_losses", "away_losses", "matchup_h_a_delta_losses"),
    ("h_tot_wght_dvoa", "a_tot_wght_dvoa", "matchup_h_a_delta_tot_wght_dvoa"),
    ("h_off_wght_dvoa", "a_off_wght_dvoa", "matchup_h_a_delta_off_wght_dvoa"),
    ("h_def_wght_dvoa", "a_def_wght_dvoa", "matchup_h_a_delta_def_wght_dvoa"),
    ("h_st_wght_dvoa", "a_st_wght_dvoa", "matchup_h_a_delta_st_wght_dvoa"),
]
FORM_PAIRS = [
    ("ewma_dynamic_window_rushing_offense_home", "ewma_dynamic_window_rushing_offense_away",
     "matchup_h_a_delta_rush_off"),
    ("ewma_dynamic_window_passing_offense_home", "ewma_dynamic_window_passing_offense_away",
     "matchup_h_a_delta_pass_off"),
    ("ewma_dynamic_window_rushing_defense_home", "ewma_dynamic_window_rushing_defense_away",
     "matchup_h_a_delta_rush_def"),
    ("ewma_dynamic_window_passing_defense_home", "ewma_dynamic_window_passing_defense_away",
     "matchup_h_a_delta_pass_def"),
]

# Features that stand or fall together when their worth is measured.
FEATURE_GROUPS = {
    "elo": GAME_PAIRS[:1],
    "qb": GAME_PAIRS[1:3],
    "record": GAME_PAIRS[3:5],
    "efficiency": GAME_PAIRS[5:],
    "form": FORM_PAIRS,
}

# The three models: label and the features they add to the shared ones.
MODELS = {
    "win": {"label": "home_team_win", "extra": ["home_team_spread"]},
    "spread": {"label": "home_team_spread", "extra": ["over_under_line"]},
    "total": {"label": "over_under_line",
              "extra": ["home_team_spread", "score_home_ewma", "score_away_ewma"]},
}
N_FOLDS = 10
FOLD_SEED = 1
