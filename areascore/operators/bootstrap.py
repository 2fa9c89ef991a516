"""Bootstrap confidence intervals for area scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, pandas_udf, xxhash64

from areascore.functions.conditions import LABELS
from areascore.operators.sampling import SEED
from areascore.session import register_module_by_value

register_module_by_value(__name__)


def with_score_interval(
    counts_df: DataFrame,
    area: str,
    level: float = 0.95,
    resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Add ``low`` and ``high``, the score's percentile bootstrap interval over rated homes.

    A home has only seven possible scores, so sampling with replacement is equivalent to one
    multinomial draw from the area's counts. The cost per area is independent of its size.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]

    @pandas_udf("low double, high double")
    def bootstrap_interval(seeds: pd.Series, histograms: pd.Series) -> pd.DataFrame:
        bounds = []
        for area_seed, counts in zip(
            seeds.to_numpy().view(np.uint64), histograms, strict=True
        ):
            n = counts.sum()
            draws = np.random.default_rng(area_seed).multinomial(
                n, counts / n, resamples
            )
            bounds.append(np.quantile(draws @ np.arange(len(counts)) / n, quantiles))
        return pd.DataFrame(bounds, columns=["low", "high"])

    label_count_cols = [f"n_{label.lower()}" for label in LABELS]
    score_histogram = array(
        expr(" - ".join(["rated", *label_count_cols])), *label_count_cols
    )
    return (
        counts_df.where("rated > 0")
        .withColumn(
            "_interval", bootstrap_interval(xxhash64(lit(seed), area), score_histogram)
        )
        .select(*counts_df.columns, "_interval.*")
    )
