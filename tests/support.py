"""Helpers that build small tables and compare results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from areascore.sources import schemas


def sample_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet tables registered as views."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns and rows match, ignoring row order and with a tolerance for floats."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.num_rows == expected_table.num_rows
    actual_table = _sort_table(actual_table)
    expected_table = _sort_table(expected_table)
    for field in actual_table.schema:
        actual_col = actual_table[field.name]
        expected_col = expected_table[field.name]
        if not pa.types.is_nested(field.type):
            assert actual_col.type == expected_col.type, field.name
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            assert [pair for pair in pairs if pair[0] != pair[1]][:3] == [], field.name


def ring(*vertices: tuple[float, float]) -> list[dict[str, float]]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def box(west: float, south: float, east: float, north: float) -> list[dict[str, float]]:
    return ring((west, south), (east, south), (east, north), (west, north))


def star(x: float, y: float, radii: Sequence[float]) -> list[dict[str, float]]:
    """Return a ring with one vertex per radius, at evenly spaced angles around (x, y)."""
    angles = np.linspace(0, math.tau, len(radii), endpoint=False)
    return ring(
        *zip(x + np.cos(angles) * radii, y + np.sin(angles) * radii, strict=True)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write input tables as Parquet with their declared schemas; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            list(rows), to_arrow_schema(schemas.declared(name))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def mean_recall(pdf, prediction_col: str = "predicted") -> float:
    """Return the balanced accuracy of a pandas DataFrame with a ``label`` column."""
    return (pdf[prediction_col] == pdf["label"]).groupby(pdf["label"]).mean().mean()
