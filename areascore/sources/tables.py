"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from areascore.functions.projections import LON_LAT, CRS_REGISTRY, set_crs
from areascore.operators.joins import deduplicate_by_key, get_partition_count
from areascore.sources import schemas, storage


@lru_cache(maxsize=256)
def _read_cached_schema(spark: SparkSession, path: str, *version: int) -> StructType:
    """Infer a table's schema, cached per table version because inference triggers a Spark job."""
    return spark.read.parquet(path).schema


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def fingerprint(self, table: str) -> dict[str, str | int]:
        """Return file metadata that identifies the table version without reading any rows."""
        path = self.path(table)
        return {
            "path": path,
            "bytes": storage.size_in_bytes(self.spark, path),
            "modified": storage.modified_at(self.spark, path),
        }

    def read(self, table: str) -> DataFrame:
        """Read all declared columns, raising on missing ones instead of filling them with nulls."""
        df = self.read_present(table)
        if missing := [
            name for name in schemas.declared(table).names if name not in df.columns
        ]:
            raise schemas.SchemaError(f"{table} lacks the columns {', '.join(missing)}")
        return df

    def read_present(self, table: str) -> DataFrame:
        """Read the declared columns that exist in the files.

        A layer's CRS comes from the metadata set at import, falling back to the ``<table>.crs``
        sidecar file and then to the table's default CRS.
        """
        file_fields = {
            field.name.lower(): field for field in self._stored_schema(table)
        }
        schema = StructType(
            [field for field in schemas.declared(table) if field.name in file_fields]
        )
        df = self.spark.read.schema(schema).parquet(self.path(table))
        if "geom" not in schema.names:
            return df
        if "crs" in file_fields["geom"].metadata:
            return df.withMetadata("geom", file_fields["geom"].metadata)
        crs_path = f"{self.folder}/{table}.crs"
        if storage.exists(self.spark, crs_path):
            return self.in_system(df, storage.read_text(self.spark, crs_path).strip())
        return self.in_system(df, schemas.COORDINATE_SYSTEMS.get(table, LON_LAT))

    def in_system(self, layer: DataFrame, crs: str) -> DataFrame:
        """Tag a layer with a CRS that is built in or defined in ``coordinate_systems``."""
        if crs in CRS_REGISTRY or not storage.exists(
            self.spark, self.path("coordinate_systems")
        ):
            return set_crs(layer, crs)
        definition = self.read("coordinate_systems").where(col("crs") == crs).first()
        return set_crs(layer, crs, definition and definition.asDict())

    def require(self, *tables: str) -> None:
        """Validate that each table's files contain all declared columns with the declared types."""
        for table in tables:
            schemas.require_columns(table, self._stored_schema(table))

    def _stored_schema(self, table: str) -> StructType:
        return _read_cached_schema(self.spark, *self.fingerprint(table).values())

    def properties(
        self, *columns: str | Column, where: Column | None = None
    ) -> DataFrame:
        """Return one row per property with ``propid`` and the given columns (default: all).

        Reloads leave exact duplicates in the vendor table. Hot keys are deduplicated before the
        shuffle, so a heavily duplicated property does not cause skew. Only the requested columns
        need to exist.
        """
        records_df = (self.read_present if columns else self.read)("property_records")
        num_partitions = get_partition_count(records_df)
        records_df = records_df if where is None else records_df.where(where)
        selected_df = records_df.select("propid", *columns) if columns else records_df
        return deduplicate_by_key(selected_df, "propid", num_partitions)

    def points(self) -> DataFrame:
        """Return only the coordinates of all records, for cheap estimates of property density."""
        return self.read_present("property_records").select("lon", "lat")
