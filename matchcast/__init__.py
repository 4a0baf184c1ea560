"""matchcast: head-to-head matchup analytics and forecasting on Spark.

The library turns schedules, ratings, efficiency tables, bookmaker lines and
play-by-play events into per-team time series, smooths them, joins them into
one feature row per game and fits models for the winner, the point spread and
the over/under line. Everything is expressed as lazy DataFrame plans so that
Catalyst and adaptive query execution choose the physical strategy.
"""

__version__ = "0.1.0"
