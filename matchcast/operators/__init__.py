"""Generic DataFrame operators: relational helpers, series, statistics, models."""
