"""Each plan with reference SQL returns exactly what the SQL returns."""

import duckdb
import pytest

from matchcast.plans import audits, forecast, form, games, ingest, reports, studies
from matchcast.plans.reference_sql import reference_sql
from tests.conftest import folder, rows_equal

PLANS = {
    "week_label_map": games.week_label_map,
    "clean_schedule": games.clean_schedule,
    "game_results": games.game_results,
    "unmatched_ratings": games.unmatched_ratings,
    "odds_update_merge": games.odds_update_merge,
    "game_lines": games.game_lines,
    "odds_conflicts": games.odds_conflicts,
    "cover_outcomes": games.cover_outcomes,
    "team_records": games.team_records,
    "game_efficiency_sides": games.game_efficiency_sides,
    "team_week_scores": games.team_week_scores,
    "score_moving_average": games.score_moving_average,
    "team_score_forecast": games.team_score_forecast,
    "team_score_forecast_no_leak": games.team_score_forecast_no_leak,
    "game_feature_table": games.game_feature_table,
    "team_week_epa": form.team_week_epa,
    "forecast_horizon": form.forecast_horizon,
    "dynamic_span_epa": form.dynamic_span_epa,
    "team_form_series": form.team_form_series,
    "top_form_teams_next_week": form.top_form_teams_next_week,
    "matchup_form_features": form.matchup_form_features,
    "matchup_deltas": form.matchup_deltas,
    "team_season_records": reports.team_season_records,
    "cover_rates_by_season": reports.cover_rates_by_season,
    "favorite_win_rate_by_spread": reports.favorite_win_rate_by_spread,
    "line_error_by_season": reports.line_error_by_season,
    "home_advantage_by_season": reports.home_advantage_by_season,
    "strength_of_schedule": reports.strength_of_schedule,
    "play_mix_by_team_season": reports.play_mix_by_team_season,
    "team_epa_season_ranking": reports.team_epa_season_ranking,
    "late_play_audit": reports.late_play_audit,
    "team_bye_weeks": reports.team_bye_weeks,
    "team_rest_days": reports.team_rest_days,
    "spread_error_by_team": reports.spread_error_by_team,
    "schedule_quarantine": games.schedule_quarantine,
    "play_quarantine": ingest.play_quarantine,
    "play_ingest": ingest.play_ingest,
    "game_table_export": ingest.game_table_export,
    "input_quality_report": audits.input_quality_report,
    "unresolved_team_names": audits.unresolved_team_names,
    "play_game_reconciliation": audits.play_game_reconciliation,
    "open_periods": forecast.open_periods,
    "team_indicator_levels": forecast.team_indicator_levels,
    "target_summary": forecast.target_summary,
    "dropped_games": studies.dropped_games,
    "division_strength": studies.division_strength,
}
TABLES = ["team_names", "schedule", "ratings", "efficiency", "odds", "odds_updates", "plays", "divisions"]


def _duck(path):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_reference_sql(spark, name, dataset):
    path = folder(dataset)
    df = PLANS[name](spark, path)
    rel = _duck(path).sql(reference_sql(name))
    assert df.columns == rel.columns
    ok, why = rows_equal(df.collect(), rel.fetchall())
    assert ok, why
