"""Walks up the locality parent links (district -> municipality, village ->
district -> municipality) by pointer jumping.

Each round joins the current pointers with themselves, so the distance a
pointer covers doubles; every finite walk ends within ceil(log2(n)) + 1
rounds for n localities, and walks still open after that are in a cycle.
Each round's state is checkpointed to the session's shared checkpoint
folder, which keeps the plan small and survives lost executors.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import parse_id, parse_id_nonzero
from ..session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def locality_parents(localities: DataFrame) -> DataFrame:
    """One row per parsed id: its parent (smallest parsed parent among its
    rows) and its own code (smallest parsed municipality code, 0 as NULL)."""
    return (localities.select(parse_id("loc_nu").alias("id"),
                              parse_id("loc_nu_sub").alias("parent"),
                              parse_id_nonzero("mun_nu").alias("code"))
            .where(F.col("id").isNotNull())
            .groupBy("id").agg(F.min("parent").alias("parent"), F.min("code").alias("code")))


def walk_to_terminal(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` links from every ``id`` to the node whose ``next`` is NULL.

    ``nodes`` has one row per ``id`` and a ``next`` column naming another id
    or NULL.  Returns (id, terminal, steps); terminal and steps are NULL when
    the walk enters a cycle.
    """
    n = nodes.count()
    rounds = max(1, math.ceil(math.log2(n + 1))) + 1
    state = _checkpoint(nodes.select(
        "id",
        F.coalesce("next", "id").alias("ptr"),
        F.when(F.col("next").isNull(), 0).otherwise(1).alias("steps"),
        F.col("next").isNull().alias("done")))
    for _ in range(rounds):
        if state.where(~F.col("done")).isEmpty():
            break
        other = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("o_ptr"),
                             F.col("steps").alias("o_steps"), F.col("done").alias("o_done"))
        state = _checkpoint(
            state.join(other, "ptr", "left").select(
                "id",
                F.when(F.col("done"), F.col("ptr")).otherwise(F.col("o_ptr")).alias("ptr"),
                F.when(F.col("done"), F.col("steps"))
                .otherwise(F.col("steps") + F.col("o_steps")).alias("steps"),
                (F.col("done") | F.col("o_done")).alias("done")))
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("terminal"),
        F.when(F.col("done"), F.col("steps")).cast("int").alias("steps"))


def _with_known_parent(parents: DataFrame) -> DataFrame:
    """Parent kept only when it names an existing id."""
    ids = parents.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    return parents.join(ids, "parent", "left").withColumn(
        "parent", F.when(F.col("known"), F.col("parent"))).drop("known")


def resolve_locality_root(localities: DataFrame) -> DataFrame:
    """Each locality id with its top-level ancestor and the links followed."""
    parents = _with_known_parent(locality_parents(localities))
    walked = walk_to_terminal(parents.select("id", F.col("parent").alias("next")))
    return walked.select(F.col("id").alias("loc_nu"), F.col("terminal").alias("root"),
                         F.col("steps").alias("depth"))


def inherit_municipality_code(localities: DataFrame) -> DataFrame:
    """Each locality id with the code of the nearest ancestor-or-self that has
    one, and the id it came from."""
    parents = _with_known_parent(locality_parents(localities))
    nodes = parents.select("id", F.when(F.col("code").isNull(), F.col("parent")).alias("next"))
    walked = walk_to_terminal(nodes)
    codes = parents.select(F.col("id").alias("terminal"), "code")
    return (walked.join(codes, "terminal", "left")
            .select(F.col("id").alias("loc_nu"), F.col("code").alias("municipio_ibge"),
                    F.when(F.col("code").isNotNull(), F.col("terminal")).alias("source_loc_nu")))
