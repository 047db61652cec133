"""Refits of action values after new data, for the states whose values can change only.

A day of new lines touches some items. Their edges change, and with them the
levels of every state that leads to them, one step further per level. A refit
starts from the folder that an earlier fit filled. At each level it computes the
*due* states: those whose edges changed, and those with an edge to a state whose
level below moved. All others keep their rows. The levels are the same
tables as a full fit's, to the last bit.

A fit's folder holds its rewarded edges, one table per level (``level=k``) and
the states computed for it (``due=k``). The earlier folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextitem.operators import values
from nextitem.operators.indexing import broadcast_if_small
from nextitem.workspace import is_complete, list_folders, write_table


def changed_states(edges: DataFrame, former: DataFrame) -> DataFrame:
    """``(state)``: antecedents whose rewarded edges differ between two tables, also those in one only.

    Both tables are bucketed by antecedent, so their edges are reduced to one row per state where they lie.
    """

    def digest(table: DataFrame, name: str) -> DataFrame:
        # Two independent sums that do not depend on the order of the edges.
        marks = F.struct(F.bit_xor(F.xxhash64("consequent", "pr")), F.sum(F.xxhash64("pr", "consequent").cast("decimal(20,0)")))
        return table.groupBy(F.col("antecedent").alias("state")).agg(marks.alias(name))

    both = digest(edges, "now").join(digest(former, "before"), "state", "full_outer")
    return both.where(~F.col("now").eqNullSafe(F.col("before"))).select("state")


def moved_states(level: DataFrame, former: DataFrame) -> DataFrame:
    """``(state)``: states whose value differs between two tables of one level, also those in one only."""
    both = level.join(former.withColumnRenamed("u", "before"), "state", "full_outer")
    return both.where(~F.col("u").eqNullSafe(F.col("before"))).select("state")


def refit_action_values(
    edges: DataFrame,
    rewards: DataFrame | None,
    folder: str,
    former: str | None = None,
    gamma: float = values.DEFAULT_GAMMA,
    depth: int = values.DEFAULT_DEPTH,
    default_reward: float = values.DEFAULT_REWARD,
) -> DataFrame:
    """``(premise, conclusion, value)``, equal to ``fit_action_values`` on the same edges and rewards.

    ``folder`` keeps the fit for later refits. ``former`` is the folder of an earlier
    one with the same discount; levels that it lacks are computed for all states, as
    they are without it. A stopped refit goes on from its finished levels when it is
    called again with the same data and ``folder``.
    """
    spark = edges.sparkSession
    by_antecedent = values.prepare_edges(edges, rewards, default_reward, folder)
    by_consequent, small = values.edges_for_levels(by_antecedent, folder)
    changed = below = moved = None
    if former is not None:
        if not any(name.startswith("edges-") for name in list_folders(spark, former)):
            raise ValueError(f"{former} holds no earlier fit")
        earlier = values.prepare_edges(edges.limit(0), None, default_reward, former)
        changed = write_table(changed_states(by_antecedent, earlier), f"{folder}/changed")
    for k in range(1, depth):
        target, known = f"{folder}/level={k}", f"{former}/level={k}"
        reusable = former is not None and is_complete(spark, known) and (k == 1 or moved is not None)
        if not is_complete(spark, target):
            if reusable:
                due = changed
                if k > 1:
                    leading = by_consequent.join(broadcast_if_small(moved.withColumnRenamed("state", "consequent")), "consequent", "left_semi")
                    due = due.union(leading.select(F.col("antecedent").alias("state"))).distinct()
                due = broadcast_if_small(write_table(due, f"{folder}/due={k}"))
                open_edges = by_antecedent.join(due.withColumnRenamed("state", "antecedent"), "antecedent", "left_semi")
                kept = spark.read.parquet(known).join(due, "state", "left_anti")
                level = kept.unionByName(values.next_level(open_edges, below, gamma, small))
            else:
                # The first level needs no level below it, so it is taken where an antecedent's edges lie together.
                level = values.next_level(by_antecedent if below is None else by_consequent, below, gamma, small)
            write_table(level, target)
        below = spark.read.parquet(target)
        moved = write_table(moved_states(below, spark.read.parquet(known)), f"{folder}/moved={k}") if reusable else None
    return values.values_from_level(by_consequent, below, gamma, depth, small)


def computed_states(spark: SparkSession, folder: str, level: int) -> DataFrame:
    """``(state)``: the states that a refit in ``folder`` computed for one level; the others kept their values."""
    due = f"{folder}/due={level}"
    return spark.read.parquet(due if is_complete(spark, due) else f"{folder}/level={level}").select("state")
