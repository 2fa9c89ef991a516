"""Reader for the rural-urban commuting area (RUCA) codes CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, nullif

from areascore.functions.recodes import UNKNOWN_COMMUTING_CODE, urbanicity
from areascore.sources.csv_files import read_csv
from areascore.sources.schemas import TABLES


def load_commuting_codes(spark: SparkSession, path: str) -> DataFrame:
    """Load the RUCA codes, deduplicate by tract and derive urbanicity.

    GEOIDs are kept as strings; those that are not exactly 11 digits are flagged as invalid.
    """
    codes = read_csv(spark, path, TABLES["ruca_codes"])
    return codes.dropDuplicates(["geoid"]).select(
        coalesce("geoid", lit("")).alias("geoid"),
        "ruca",
        nullif("ruca2010", lit(UNKNOWN_COMMUTING_CODE)).alias("ruca2010"),
        expr(urbanicity("ruca2010")).alias("urbanicity"),
        col("geoid").rlike(r"\A[0-9]{11}\z").eqNullSafe(True).alias("valid_geoid"),
    )
