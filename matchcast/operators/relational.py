"""Relational building blocks shared by the plans."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of exact copies.

    `key` names the columns on which equal rows are promised to be exact
    copies (what the input promises). The rows are made
    distinct over the columns already selected: with every column a grouping
    key, Spark uses hash aggregation with a map-side combine, where keeping
    the first of each key would fall back to a sort-based aggregate for
    string columns. Callers select only the columns they need first, so the
    shuffle carries the pruned rows.
    """
    return df.distinct()


def resolve_ids(df: DataFrame, names: DataFrame, pairs: Iterable[tuple[str, str]],
                name_col: str = "team_name", id_col: str = "team_id") -> DataFrame:
    """Look up an id for each name column in a name dimension (exact match).

    `pairs` maps a name column of `df` to the id column to add. Unknown names
    give NULL. The dimension is one row per name; the planner broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a shuffle join beyond it.
    """
    dim = names.select(F.col(name_col).alias("_name"), F.col(id_col).alias("_id"))
    for name, out in pairs:
        d = dim.withColumnsRenamed({"_name": f"_{out}_name", "_id": out})
        df = df.join(d, df[name] == d[f"_{out}_name"], "left").drop(f"_{out}_name")
    return df


def attach_sides(games: DataFrame, side_table: DataFrame,
                 game_keys: dict[str, str], side_key: str,
                 sides: dict[str, str], columns: dict[str, str]) -> DataFrame:
    """Left-join one row of `side_table` for each side of a game.

    `game_keys` maps game columns to side-table columns shared by both sides
    (for example season and week); `sides` maps an output prefix to the game's
    id column for that side; `columns` maps side-table columns to output
    names, where '{side}' in a name is replaced by the side's prefix.
    `side_table` must be unique on its keys so games are never repeated.
    """
    for side, id_col in sides.items():
        sel = [F.col(v).alias(f"_k_{k}") for k, v in game_keys.items()]
        sel.append(F.col(side_key).alias("_k_id"))
        sel += [F.col(src).alias(dst.format(side=side)) for src, dst in columns.items()]
        right = side_table.select(*sel)
        cond = [games[k] == right[f"_k_{k}"] for k in game_keys]
        cond.append(games[id_col] == right["_k_id"])
        games = games.join(right, cond, "left").drop(*[f"_k_{k}" for k in game_keys], "_k_id")
    return games


def pair_deltas(df: DataFrame, pairs: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Add home-minus-away columns; NULL when either side is NULL."""
    return df.withColumns({d: F.col(h) - F.col(a) for h, a, d in pairs})


def one_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep keys that carry exactly one distinct row; drop disagreeing keys.

    A count over each key (a window over groups of a few rows) keeps this a
    single pass over the input instead of a second branch that recounts it.
    """
    d = df.distinct()
    n = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return d.withColumn("_n", n).filter(F.col("_n") == 1).drop("_n")


def latest_by(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by `order` (compared left to right,
    NULL lowest).

    Written as row_number() = 1 over the key, which Spark plans with a
    partial per-key limit before the shuffle, so a key with many rows is
    reduced on the map side.
    """
    w = Window.partitionBy(*key).orderBy(*[c.desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
