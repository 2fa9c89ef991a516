"""Pipeline run context: paths, settings and stage completion tracking."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from areascore.functions.hexagons import STANDARD_EDGE_KM, STANDARD_RESOLUTION
from areascore.models.classifiers import LEARNERS
from areascore.operators.features import SplitSettings
from areascore.operators.trials import LAST_FINAL_TRIAL
from areascore.session import run_concurrently
from areascore.sources import storage
from areascore.sources.csv_files import write_csv
from areascore.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings(SplitSettings):
    """Configuration for a pipeline run."""

    # Materialize the cleaned and enriched tables and join them, instead of using a single pass.
    store_steps: bool = False
    learner: str = "forest"
    # Overrides for the learner's hyperparameter search bounds, e.g. {"max_depth": [8, 16]}.
    search_bounds: dict[str, list[float]] = field(default_factory=dict)
    # Number of trials the study must contain before a model is fitted.
    trials: int = 1
    # Select the best hyperparameters from trials up to this number, or from all requested trials.
    last_final_trial: int = LAST_FINAL_TRIAL
    # Split to calibrate on: "train", or "unused" for rows the model has never seen.
    calibration_split: str = "train"
    # Predict with the calibrated model's F1 thresholds instead of the argmax class.
    use_thresholds: bool = False
    # Score on true H3 cells instead of the equal-area hex grid.
    use_h3: bool = False
    h3_resolution: int = STANDARD_RESOLUTION
    cell_edge_km: float = STANDARD_EDGE_KM

    def __post_init__(self) -> None:
        if self.learner not in LEARNERS:
            raise ValueError(
                f"learner must be one of {', '.join(LEARNERS)}, not {self.learner!r}"
            )
        if self.trials < 1:
            raise ValueError("a model needs at least one trial")
        if self.calibration_split not in ("train", "unused"):
            raise ValueError(
                f"cannot calibrate on the split {self.calibration_split!r}"
            )
        if self.h3_resolution not in range(0, 16, 2):
            raise ValueError("H3 grids need an even resolution from 0 to 14")


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with its upstream dependencies, input tables and the settings it uses.

    Upstream stages run concurrently, so they must not share a dependency.
    """

    work: Callable[[Run], None]
    needs: Callable[[Settings], Sequence[Stage]]
    reads: Sequence[str]
    settings: Sequence[str]

    @property
    def name(self) -> str:
        return self.work.__name__


def stage(
    needs: Sequence[Stage] | Callable[[Settings], Sequence[Stage]] = (),
    reads: Sequence[str] = (),
    settings: Sequence[str] = (),
) -> Callable[[Callable[[Run], None]], Stage]:
    """Declare a function as a stage. ``needs`` lists its dependencies or derives them from settings."""
    return lambda func: Stage(
        func, needs if callable(needs) else lambda _: needs, reads, settings
    )


class Run:
    """A pipeline run whose stages exchange tables and JSON documents in one output directory.

    A stage is up to date while its completion record matches its input tables, settings and
    upstream result IDs. New input data or a stage rerun therefore invalidates all downstream
    stages.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        settings: Settings = Settings(),
    ) -> None:
        self.spark = spark
        self.inputs = Tables(spark, input_dir)
        self.output_dir = output_dir or storage.scratch_folder(spark, "run")
        self.settings = settings

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table saved by ``write``, using its stored schema."""
        schema = StructType.fromJson(self.read_json(f"{name}/_schema"))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and its schema, which partitioned files alone would not preserve."""
        written_df = storage.write_table(df, self.path(name), partition_by)
        self.write_json(f"{name}/_schema", written_df.schema.jsonValue())
        return written_df

    def write_csv(self, name: str, df: DataFrame) -> None:
        write_csv(df, self.path(name))

    def has_json(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(f"{name}.json"))

    def read_json(self, name: str) -> Any:
        return storage.read_json(self.spark, self.path(f"{name}.json"))

    def write_json(self, name: str, document: Any) -> None:
        storage.write_json(self.spark, self.path(f"{name}.json"), document)

    def finish(self, stage: Stage, *, again: bool = False) -> str:
        """Run the stage and its dependencies unless up to date, and return its result ID."""
        dependencies = stage.needs(self.settings)
        upstream_ids = run_concurrently(
            self.spark, *(partial(self.finish, dep) for dep in dependencies)
        )
        fingerprint = self._basis(stage, upstream_ids)
        record_name = f"stages/{stage.name}"
        if self.has_json(record_name):
            record = self.read_json(record_name)
            if record.get("basis") == fingerprint and not again:
                return record["result"]
            self.outdate(stage)
        log.info("stage %s started", stage.name)
        with storage.scratch_scope(self.spark):
            stage.work(self)
        record = {"basis": fingerprint, "result": uuid.uuid4().hex}
        self.write_json(record_name, record)
        log.info("stage %s finished", stage.name)
        return record["result"]

    def result_of(self, stage: Stage) -> str | None:
        """Return the stage's result ID, or None if it is not up to date, without running it."""
        record_name = f"stages/{stage.name}"
        if not self.has_json(record_name):
            return None
        record = self.read_json(record_name)
        fingerprint = self._basis(
            stage, [*map(self.result_of, stage.needs(self.settings))]
        )
        return record["result"] if record.get("basis") == fingerprint else None

    def outdate(self, stage: Stage) -> None:
        """Invalidate the stage and, as a result, all downstream stages."""
        self.write_json(f"stages/{stage.name}", {})

    def _basis(
        self, stage: Stage, upstream_ids: Sequence[str | None]
    ) -> dict[str, dict]:
        dependencies = stage.needs(self.settings)
        return {
            "inputs": {table: self.inputs.fingerprint(table) for table in stage.reads},
            "settings": {
                name: repr(getattr(self.settings, name)) for name in stage.settings
            },
            "needs": {
                dep.name: result_id
                for dep, result_id in zip(dependencies, upstream_ids, strict=True)
            },
        }
