"""Topological sort of tool calls that preserves the logged order where possible.

A ``call`` is a struct (conv_id, call_id). Each edge links a ``call`` to a dependency, ``needs``.
``place`` is a call's position, a struct (turn, depth): depth steps after that turn's logged calls.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from areascore.llm.corpus import checkpoint
from areascore.operators.joins import SLICE, find_hot_keys, salted_join

TOO_EARLY = "needed >= place"
_FIRST_OF_CYCLE = "earliest = origin"


@dataclass(frozen=True)
class Dependencies:
    """Dependency graph ``edges`` and the ``hot`` keys in ``needs`` that require a salted join."""

    edges: DataFrame
    hot: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> Dependencies:
        return cls(edges, find_hot_keys(edges, "needs"))

    def between(self, positions: DataFrame) -> DataFrame:
        """Add each edge's call position (``place``) and dependency position (``needed``).

        ``needed`` is null if the dependency is unknown.
        """
        dependency_positions = positions.selectExpr("call AS needs", "place AS needed")
        positioned_edges = self.edges.join(positions, "call")
        return salted_join(
            positioned_edges, dependency_positions, "needs", self.hot, "left"
        ).drop(SLICE)

    def in_conversations_of(self, calls: DataFrame) -> Dependencies:
        conv_ids = calls.selectExpr("call.conv_id AS chat").distinct()
        return replace(
            self, edges=self.edges.join(conv_ids, expr("call.conv_id <=> chat"), "semi")
        )

    def waived_for(self, calls: DataFrame) -> Dependencies:
        return replace(
            self, edges=checkpoint(self.edges.join(calls, "call", "anti"), "call-edges")
        )


def _offset_position_sql(position: str, steps: int) -> str:
    return f"struct({position}.turn, {position}.depth + {steps} AS depth)"


def _propagate_positions(positioned_edges: DataFrame) -> DataFrame:
    """Move each call after its latest dependency, transitively, using pointer doubling.

    ``ahead`` points to the ancestor ``steps`` hops away, and ``earliest`` tracks the earliest call
    on that path. If this equals ``origin`` (the call itself), the call is the first of a cycle and
    the returned positions are invalid.
    """
    latest = expr("max(struct(needed AS place, needs AS call)) AS earliest")
    latest_deps = (
        positioned_edges.where("needed IS NOT NULL")
        .groupBy("call", "place")
        .agg(latest)
    )
    chains = latest_deps.selectExpr(
        "call",
        "struct(place, call) AS origin",
        "earliest",
        "earliest.call AS ahead",
        f"greatest(place, {_offset_position_sql('earliest.place', 1)}) AS place",
    )
    chains = checkpoint(chains, "call-chains")
    steps = 1
    while True:
        ancestors = chains.selectExpr(
            "call AS ahead", "struct(earliest, ahead, place) AS onward"
        )
        candidate_position = _offset_position_sql("onward.place", steps)
        chains = salted_join(
            chains, ancestors, "ahead", find_hot_keys(chains, "ahead"), "left"
        ).selectExpr(
            "call",
            "origin",
            "least(earliest, onward.earliest) AS earliest",
            "onward.ahead",
            f"greatest(place, {candidate_position}) AS place",
            f"{candidate_position} > place AS moved",
        )
        chains = checkpoint(chains, "call-chains")
        steps = 2 * steps
        if chains.selectExpr(f"any({_FIRST_OF_CYCLE}) OR NOT any(moved)").first()[0]:
            return chains


def compute_topological_positions(
    calls: DataFrame, dependencies: Dependencies
) -> DataFrame:
    """Return the earliest position (``place``) for each (call, turn) after all its dependencies.

    A call keeps its logged turn unless that violates a dependency, in which case it moves directly
    after its latest dependency. An ordered log takes one pass, regardless of chain length. When
    updates cascade, a chain of n calls takes about log2(n) passes, repeated only while the updates
    change which dependency is latest. Cycles are broken by dropping their earliest call's
    dependencies.
    """
    positions = calls.selectExpr("call", "struct(turn, 0L AS depth) AS place")
    is_first_pass = True
    while True:
        violations = dependencies.between(positions).where(TOO_EARLY)
        updates = checkpoint(
            violations.selectExpr("call", f"{_offset_position_sql('needed', 1)} place"),
            "call-moves",
        )
        if updates.isEmpty():
            return positions
        if not is_first_pass:
            chains = _propagate_positions(
                dependencies.in_conversations_of(updates).between(positions)
            )
            cycle_starts = chains.where(_FIRST_OF_CYCLE)
            if not cycle_starts.isEmpty():
                dependencies = dependencies.waived_for(cycle_starts)
                continue
            updates = chains.select("call", "place")
        merged = (
            positions.unionByName(updates)
            .groupBy("call")
            .agg(F.max("place").alias("place"))
        )
        positions = checkpoint(merged, "call-places")
        is_first_pass = False
