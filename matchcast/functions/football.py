"""Football-specific column expressions: week labels, outcomes, lines, records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast import presets
from matchcast.functions.columns import col_, digits_part, flag, int_text


def week_number(label: str | Column, season: str | Column,
                rounds: dict[str, int] | None = None,
                shift_from: int = presets.LONG_SEASON_FROM) -> Column:
    """Week number of a raw week label.

    Playoff round labels map through `rounds` (exact, case-sensitive), one
    week later from season `shift_from` on; any other label is read as an
    integer after trimming spaces. Unreadable labels and NULL give NULL.
    """
    rounds = presets.PLAYOFF_WEEKS if rounds is None else rounds
    label, season = col_(label), col_(season)
    shift = F.when(season >= shift_from, F.lit(1)).otherwise(F.lit(0))
    expr = None
    for text, week in rounds.items():
        cond = label == F.lit(text)
        expr = F.when(cond, F.lit(week) + shift) if expr is None else expr.when(cond, F.lit(week) + shift)
    return expr.otherwise(int_text(label))


def home_win(home_score: str | Column, away_score: str | Column) -> Column:
    """1 for a home win, 0 for a loss or a tie, NULL if unplayed."""
    return flag(col_(home_score) > col_(away_score))


def winner(home_id: str | Column, away_id: str | Column,
           home_score: str | Column, away_score: str | Column) -> Column:
    """Winning id, 'tie', or NULL when a score is missing."""
    h, a = col_(home_score), col_(away_score)
    return (F.when(h > a, col_(home_id)).when(a > h, col_(away_id))
            .when(h == a, F.lit("tie")))


def margin(home_score: str | Column, away_score: str | Column) -> Column:
    return F.abs(col_(home_score) - col_(away_score))


def home_signed_spread(favorite: str | Column, home_id: str | Column,
                       away_id: str | Column, spread: str | Column) -> Column:
    """The favourite's spread seen from the home side: as given for a home
    favourite, negated for an away one, 0 for a pick'em, else NULL. The
    favourite id is compared after trimming surrounding spaces."""
    fav = F.trim(col_(favorite))
    return (F.when(fav == col_(home_id), col_(spread))
            .when(fav == col_(away_id), -col_(spread))
            .when(fav == F.lit(presets.PICK), F.lit(0.0)))


def under_cover(total: str | Column, line: str | Column) -> Column:
    """1 if the total stayed under the line, 0 otherwise, NULL if unknown."""
    return flag(col_(total) < col_(line))


def home_cover(spread: str | Column, home_score: str | Column, away_score: str | Column) -> Column:
    """1 if the home side covered; exactly on the number is not a cover."""
    return flag(col_(spread) + col_(home_score) > col_(away_score))


def period_key(season: str | Column, label: str | Column) -> Column:
    """Season and raw week label joined by '_', skipping a NULL label."""
    return F.concat_ws("_", col_(season).cast("string"), col_(label))


def record_part(record: str | Column, n: int) -> Column:
    """Part n (1-based) of a 'W-L[-T]' record split on ASCII '-' only."""
    return digits_part(F.split_part(col_(record), F.lit("-"), F.lit(n)))
