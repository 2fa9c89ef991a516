"""Synthetic test dataset for a small fictional country, in which nearly every row is an edge case.

Points lie on a quarter-degree grid, so many fall exactly on polygon edges, vertices and hole
boundaries. The data is skewed: a third of the properties share one location, and a single property
accounts for a third of all rows.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from areascore.functions.conditions import LABELS
from areascore.sources.schemas import BLOCK_GROUP_METRICS
from tests.support import box, ring, write_tables

NUM_HOMES = 900
# Synthetic, deliberately malformed vendor text.
EDGE_CASE_TEXTS = [
    None,
    "",
    "nan",
    "None",
    " NA",
    'a "b", c\\',
    "two\r\nlines\n",
    "façade",
    "x" * 5000,
]

_COLUMN_VALUES = {
    "fips": ["01001", "01001", "01003", "02001", "1", "", None],
    "taxamt": [None, 9.99, 10.0, 800.0, 2500.5, 50000.0, 50000.01],
    "yearbuilt": [None, 1599, 1600, 1950, 1990, 2024, 2025],
    "renoyear": [None, 0, 1800, 1999, 2010, 2024],
    "numparksp": [None, -1, 0, 2, 10, 11],
    "bedrooms": [-1.0, 0.0, 3.0, 4.0, 30.0],
    "bathrooms": [-1.0, 1.5, 2.0, 20.0, 20.5],
    "condition_cat": [
        *LABELS[1:],
        *LABELS[1:],
        *[None] * 7,
        "Very Good",
        "GOOD",
        "Fair ",
        "",
    ],
    "basmnttype_cat": [
        None,
        None,
        "No Basement",
        "no basement",
        "Daylight, Full",
        "No Basement\n",
    ],
    "consttype_cat": [None, None, "Wood"],
    "extcover_cat": [
        None,
        "Siding Not (aluminum, vinyl, etc.) ",
        "Siding Not (aluminum, vinyl, etc.)",
    ],
    "fueltype_cat": EDGE_CASE_TEXTS,
    "heattype_cat": [None, None, "Wood Burning", *EDGE_CASE_TEXTS],
    "rooftype_cat": [None, None, "", "Gable"],
}
_EDGE_CASE_POINTS = [
    (None, 1.0),
    (1.0, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, 0.04),
    (180.0, 90.0),
    (-180.0, -90.0),
    (181.0, 1.0),
    (1.0, 91.0),
    (1.0, 85.06),
    (4.01, 1.0),
    (2.0, -0.015),
    (0.51, 1.0),
    (4.03, 4.0),
]
_PROBS = [
    [1 / 6] * 6,
    [0, 0, 0.5, 0.5, 0, 0],
    [0, 0, 0, 0, 0, 1],
    [0.1, 0.3, 0.3, 0.1, 0.1, 0.1],
    [0.5, 0.25, 0.125, 0.125, 0, 0],
    [0, 0.05, 0.05, 0.2, 0.6, 0.1],
]

_WITH_LAKE_AND_ISLAND = [
    [box(0, 0, 2, 2), box(0.5, 0.5, 1.5, 1.5)],
    [ring((1, 0.75), (0.75, 1), (1, 1.25), (1.25, 1))],
]
_SHAPES = {
    "01001000100": _WITH_LAKE_AND_ISLAND,
    "01001000200": [[ring((2, 0), (4, 0), (4, 2))]],
    "01003000100": [[ring((2, 0), (2, 2), (2, 2), (4, 2))]],
    "02001000100": [[box(0, 2, 1, 3)], [box(1, 3, 4, 4)]],
    "02001000200": [[box(9, 9, 10, 10)]],
}


def _make_record(rng: random.Random) -> dict:
    grid_point = (rng.randrange(-1, 18) / 4, rng.randrange(-1, 18) / 4)
    lon, lat = rng.choices(
        [grid_point, (0.3, 0.3), rng.choice(_EDGE_CASE_POINTS)], [5, 3, 1]
    )[0]
    return {
        "lon": lon,
        "lat": lat,
        **{name: rng.choice(v) for name, v in _COLUMN_VALUES.items()},
    }


def _make_updates(rng: random.Random) -> list[dict]:
    start = datetime(2025, 3, 30, 23, tzinfo=UTC)
    updates = []
    for update_id in rng.sample(range(1000), 400):
        changed_at = start + timedelta(hours=rng.choice([0, 1, 24, 25, 49, 800]))
        is_deleted = rng.random() < 0.2
        updates.append(
            {
                "update_id": update_id,
                "propid": rng.choice(
                    [7, rng.randrange(100), rng.randrange(NUM_HOMES + 200)]
                ),
                "is_deleted": is_deleted,
                "changed_at": changed_at if rng.random() < 0.9 else None,
                "received_at": changed_at
                + timedelta(seconds=rng.choice([-9, 86400, 86400.5, 9e6])),
                **({} if is_deleted else _make_record(rng)),
            }
        )
    return updates + rng.sample(updates, 60)


def _make_trials(rng: random.Random) -> list[dict]:
    scores = [
        None,
        [],
        [None],
        [0.5, None],
        [0.25, 0.75],
        [0.5 + 5e-13],
        [0.1, 0.2, 0.3],
    ]
    trials = [
        {
            "trial_id": trial_id,
            "study_name": rng.choice(["a", "a", "A", "b ", f"lone {trial_id}"]),
            "trial_number": rng.choice([0, 3, 25, 26, 50, 51]),
            "trial_state": rng.choice(["COMPLETE", "COMPLETE", "complete", "FAIL"]),
            "tree_depth": rng.choice([None, 4, 9]),
            "train_scores": rng.choice(scores),
            "valid_scores": rng.choice(scores),
        }
        for trial_id in range(120)
    ]
    return trials + trials[:20]


def _make_trees() -> list[dict]:
    def make_stump(yes_leaf: list[float], no_leaf: list[float], **split) -> list[dict]:
        return [
            {**split, "yes_node": 2, "no_node": 1},
            {"leaf": no_leaf},
            {"leaf": yes_leaf},
        ]

    trees = [
        make_stump(
            [1, 0, 0, 0, 0, 1], [0, 0, 2, 0, 0, 0], feature="yearbuilt_cln", border=1950
        ),
        [{"leaf": [0, 0.5, 0, 0.5, 0, 0]}],
        make_stump([0, 0, 0, 3, 0, 0], [0] * 6, feature="rooftype_cat", category="nan"),
        make_stump(
            [0, 0, 0, 0, 9, 0],
            [0] * 6,
            feature="heattype_cat",
            category=EDGE_CASE_TEXTS[5],
        ),
    ]
    return [
        {"tree_id": 10 * n, "nodes": nodes}
        for n, nodes in reversed(list(enumerate(trees)))
    ]


def write(folder: Path) -> str:
    rng = random.Random(1)
    properties = [
        {"propid": propid, **_make_record(rng)} for propid in range(NUM_HOMES)
    ]
    metrics = [
        dict.fromkeys(BLOCK_GROUP_METRICS, value)
        for value in (5.0, 0.0, 9.0, 2.0, None)
    ]
    return write_tables(
        folder,
        property_records=properties
        + properties[:40]
        + [properties[3]] * (NUM_HOMES // 2),
        property_updates=_make_updates(rng),
        tracts_2010=[
            {"geoid10": geoid[::-1], "geom": geom} for geoid, geom in _SHAPES.items()
        ],
        ruca_codes=[
            {"geoid": geoid[::-1], "ruca": ruca, "ruca2010": code}
            for geoid, ruca, code in zip(
                _SHAPES, ["1.0", "", None, "2"], [1, 1.1, 99, 10]
            )
        ]
        * 2
        + [{"geoid": "100010010"}],
        acs_block_groups=[
            {"geoid": f"{geoid}1", "geom": geom, **values, "pop_dense": 1.0}
            for (geoid, geom), values in zip(_SHAPES.items(), metrics)
        ],
        acs_tracts=[
            {"geoid": geoid, "geom": geom, "poverty_pct": poverty_pct}
            for (geoid, geom), poverty_pct in zip(
                _SHAPES.items(), [9.99, 10.0, 0.0, None, 100.0]
            )
        ],
        zip_areas=[
            {"zcta": "000001", "geom": [[box(0, 0, 2e5, 2e5)]]},
            {"zcta": "000002", "geom": [[box(9e6, 0, 9.1e6, 1e5)]]},
        ],
        state_outlines=[
            {"statefp": "02", "geom": _WITH_LAKE_AND_ISLAND},
            {"statefp": "01", "geom": [[box(1.8, 0, 2.2, 0.5)]]},
            {"statefp": "03", "geom": [[box(3, 3, 4, 4)]]},
            {"statefp": "72", "geom": [[box(3, 0, 4, 1)]]},
        ],
        hex_cells=[
            {
                "h3id": f"cell {x} {y}",
                "resolution": 7,
                "geom": [[box(x, y, x + 1, y + 1)[::winding]]],
            }
            for x in [*range(8), 20]
            for y, winding in enumerate([1, -1, 1, -1])
        ],
        model_scores=[
            {
                "propid": propid,
                "in_training": rng.random() < 0.6,
                "probs": rng.choice(_PROBS),
            }
            for propid in range(50, NUM_HOMES + 100)
        ],
        model_trees=_make_trees(),
        search_trials=_make_trials(rng),
    )
