"""Tests for topological ordering of calls, using synthetic data."""

import random
from graphlib import TopologicalSorter

import pytest

from areascore.frames import create_local_df
from areascore.llm import call_order
from areascore.llm.call_order import Dependencies, compute_topological_positions
from areascore.llm.corpus import checkpoint


def compute_call_positions(spark, turns, deps):
    """Compute call positions in Spark. ``turns`` and ``deps`` are keyed by (conv_id, call_id)."""
    call_type = "struct<conv_id: long, call_id: long>"
    calls_df = create_local_df(spark, turns.items(), f"call {call_type}, turn long")
    edges = [(call, dep) for call in deps for dep in deps[call]]
    edges_df = create_local_df(spark, edges, f"call {call_type}, needs {call_type}")
    return dict(
        compute_topological_positions(calls_df, Dependencies.of(edges_df)).collect()
    )


def reference_call_positions(turns, deps):
    positions = {}
    for call in TopologicalSorter(deps).static_order():
        lower_bounds = [
            (positions[dep][0], positions[dep][1] + 1) for dep in deps[call]
        ]
        positions[call] = max([(turns[call], 0), *lower_bounds])
    return positions


@pytest.fixture
def stored_tables(monkeypatch):
    purposes = []

    def checkpoint_spy(df, purpose):
        purposes.append(purpose)
        return checkpoint(df, purpose)

    monkeypatch.setattr(call_order, "checkpoint", checkpoint_spy)
    return purposes


def test_positions_match_sequential_topological_sort(spark, large_layers):
    rng = random.Random(3)
    turns = {
        (conv_id, n): rng.randrange(5)
        for conv_id in [None, *range(20)]
        for n in range(12)
    }
    deps = {
        (conv_id, n): [
            (conv_id, dep_id)
            for dep_id in range(n)
            if not dep_id or rng.random() < 0.25
        ]
        for conv_id, n in turns
    }
    assert compute_call_positions(spark, turns, deps) == reference_call_positions(
        turns, deps
    )


def test_long_chains_need_few_checkpoints_in_any_log_order(spark, stored_tables):
    length, rng = 1000, random.Random(4)
    tied = [7] * length
    descending = range(length, 0, -1)
    late_start = [length, *range(1, length)]
    logs = [tied, descending, late_start, rng.sample(range(length), length)]
    turns = {
        (conv_id, n): turn
        for conv_id, log in enumerate(logs)
        for n, turn in enumerate(log)
    }
    deps = {(conv_id, n): [(conv_id, n - 1)] if n else [] for conv_id, n in turns}
    assert compute_call_positions(spark, turns, deps) == reference_call_positions(
        turns, deps
    )
    assert len(stored_tables) < 20


def test_each_cycle_violates_exactly_one_dependency(spark):
    deps = {
        (size, n): [(size, (n + 1) % size)] for size in (1, 2, 9) for n in range(size)
    }
    deps |= {(9, n): [(9, n - 1)] for n in range(9, 12)}
    positions = compute_call_positions(spark, dict.fromkeys(deps, 1), deps)
    violations = sorted(
        call for call, (dep,) in deps.items() if positions[dep] >= positions[call]
    )
    assert violations == [(1, 0), (2, 0), (9, 0)]
