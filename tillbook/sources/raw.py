"""Batch and streaming readers for an environment's raw tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.text import isin_optional
from tillbook.session import get_broadcast_threshold
from tillbook.sources.catalog import CATALOG_PREFIX
from tillbook.sources.regional import REGIONS, MarketTable, RegionSlice, union_regions
from tillbook.sources.schemas import RAW_SCHEMAS, merge_schemas
from tillbook.sources.storage import join_path, has_files, get_size_bytes

Location = str | Mapping[str, str]
"""A Parquet path, a ``table:<catalog name>`` reference, or a mapping from region to either."""

# By default, a file source ignores files over a week older than the newest it has seen. Raise that
# limit so late-arriving files are still loaded. The byte limit splits a backlog into micro-batches.
FILE_STREAM_OPTIONS = {"maxFileAge": "36500d", "maxBytesPerTrigger": str(64 * 2**30)}


@dataclass(frozen=True)
class RawTables:
    """Locate and read raw tables.

    A table without an entry in ``locations`` defaults to ``<folder>/<name>.parquet``. A regional
    entity is either a single table with a ``source_region`` column or a mapping from region to
    table; both layouts produce the same result when read.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, Location] = field(default_factory=dict)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table across all regions. ``schema`` prunes the columns read from Parquet files."""

        def read_location(location: str) -> DataFrame:
            if location.startswith(CATALOG_PREFIX):
                return self.spark.read.table(location.removeprefix(CATALOG_PREFIX))
            return self.spark.read.schema(schema or _get_raw_schema(name)).parquet(
                location
            )

        return self._combine(name, read_location)

    def read_stream(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as a stream across all regions. A Parquet location must be a directory."""

        def read_location(location: str) -> DataFrame:
            reader = self.spark.readStream.options(**FILE_STREAM_OPTIONS)
            if location.startswith(CATALOG_PREFIX):
                return reader.table(location.removeprefix(CATALOG_PREFIX))
            return reader.schema(schema or _get_raw_schema(name)).parquet(location)

        return self._combine(name, read_location)

    def read_as_landed(self, name: str) -> DataFrame:
        """Read any table, merging the schemas of its files with its declared schema, if it has one."""

        def read_location(location: str) -> DataFrame:
            if location.startswith(CATALOG_PREFIX):
                return self.spark.read.table(location.removeprefix(CATALOG_PREFIX))
            inferred_df = self.spark.read.option("mergeSchema", "true").parquet(
                location
            )
            merged_schema = merge_schemas(
                RAW_SCHEMAS.get(name, inferred_df.schema), inferred_df.schema
            )
            return (
                inferred_df
                if merged_schema == inferred_df.schema
                else self.spark.read.schema(merged_schema).parquet(location)
            )

        return self._combine(name, read_location)

    def read_named(self, table: str) -> DataFrame | RegionSlice:
        """Read a landed table by name, or resolve the name to a region of a shared table.

        For example, if ``raw_core_emea_vouchers`` does not exist, return the EMEA slice of ``raw_vouchers``.
        """
        table_exists = (
            table in self.locations
            or self.folder
            and has_files(self.spark, self._location(table))
        )
        if table_exists or not any(
            f"_{region.lower()}_" in table for region in REGIONS
        ):
            return self.read_as_landed(table)
        _, market, subject = MarketTable.parse(table)
        return RegionSlice(f"raw_{subject}", market.upper())

    def key_list(self, list_name: str) -> DataFrame:
        """Return the key values of an analyst-supplied lookup list."""
        return (
            self.read("lookup_keys")
            .filter(isin_optional("list_name", [list_name]))
            .select("key_value")
        )

    def broadcast_if_small(self, df: DataFrame, *source_tables: str) -> DataFrame:
        """Add a broadcast hint to ``df`` if its source files fit within Spark's broadcast threshold.

        Spark estimates a join of small tables as the product of their sizes and would not
        broadcast it. Larger inputs and catalog tables are left to the optimizer.
        """
        paths = [path for name in source_tables for path in self._paths(name)]
        if any(path.startswith(CATALOG_PREFIX) for path in paths):
            return df
        total_bytes = sum(get_size_bytes(self.spark, path) for path in paths)
        return (
            F.broadcast(df)
            if total_bytes <= get_broadcast_threshold(self.spark)
            else df
        )

    def _location(self, name: str) -> Location:
        if name in self.locations:
            return self.locations[name]
        if self.folder is None:
            raise ValueError(f"no location is given for {name}")
        return join_path(self.folder, f"{name}.parquet")

    def _paths(self, name: str) -> list[str]:
        location = self._location(name)
        return [location] if isinstance(location, str) else list(location.values())

    def _combine(
        self, name: str, read_location: Callable[[str], DataFrame]
    ) -> DataFrame:
        location = self._location(name)
        if isinstance(location, str):
            return read_location(location)
        # Streaming checkpoints identify sources by position, so the order must be deterministic.
        return union_regions(
            {region: read_location(location[region]) for region in sorted(location)}
        )


def _get_raw_schema(name: str) -> StructType:
    if name not in RAW_SCHEMAS:
        raise ValueError(
            f"unknown raw table {name!r}; there are {', '.join(RAW_SCHEMAS)}"
        )
    return RAW_SCHEMAS[name]
