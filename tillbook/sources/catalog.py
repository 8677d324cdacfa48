"""Register and resolve stored tables in the session catalog.

Jobs accept ``table:<database>`` in place of a directory of tables, and ``table:<database>.<name>``
in place of a single table path. Files are stored under the database location and written the same
way as for path-based tables, so recovery from an interrupted job is identical.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.sql_text import literal, quoted
from tillbook.sources.schemas import merge_schemas

CATALOG_PREFIX = "table:"

# Table comment that marks a table as owned by tillbook and safe to redefine.
PUBLISHED_TABLE_COMMENT = "Published by tillbook"


def resolve_table(target: str, table_name: str) -> str:
    """Return the path or catalog reference for a table in the target directory or database."""
    target = str(target)
    return (
        f"{target}.{table_name}"
        if target.startswith(CATALOG_PREFIX)
        else f"{target.rstrip('/')}/{table_name}"
    )


def get_catalog_name(table: str) -> str | None:
    """Return the quoted SQL identifier for a catalog reference, or ``None`` for a path."""
    if not table.startswith(CATALOG_PREFIX):
        return None
    return ".".join(map(quoted, table.removeprefix(CATALOG_PREFIX).split(".")))


def resolve_table_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage path, creating its database if needed. Reject tables not owned by tillbook."""
    if not table.startswith(CATALOG_PREFIX):
        return table
    database, separator, table_name = table.rpartition(".")
    if not separator:
        raise ValueError(f"expected {CATALOG_PREFIX}<database>.<name>, got {table!r}")
    if not is_published(spark, table):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {get_catalog_name(database)}")
    return resolve_table(
        spark.catalog.getDatabase(get_catalog_name(database)).locationUri, table_name
    )


def publish_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    grows: bool = False,
) -> None:
    """Register or refresh a catalog table with its current files and schema. No-op for a path.

    If ``grows`` is true, ``schema`` is merged with the existing schema so that no columns are dropped.
    """
    qualified_name = get_catalog_name(table)
    if qualified_name is None:
        return
    location = resolve_table_location(spark, table)
    existing_schema = None
    if is_published(spark, table):
        existing_schema = spark.table(qualified_name).schema
        schema = merge_schemas(existing_schema, schema) if grows else schema
    if existing_schema is None or _build_columns_ddl(
        existing_schema
    ) != _build_columns_ddl(schema):
        # History tables have one subdirectory per run, which must not be treated as a partition column.
        layout_clause = "OPTIONS (recursiveFileLookup true)"
        if partition_by:
            layout_clause = f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        # The table is external, so dropping it does not delete its data files.
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.sql(
            f"CREATE TABLE {qualified_name} ({_build_columns_ddl(schema)}) USING parquet {layout_clause}"
            f" COMMENT {literal(PUBLISHED_TABLE_COMMENT)} LOCATION {literal(location)}"
        )
    if partition_by:
        spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(qualified_name)


def is_published(spark: SparkSession, table: str) -> bool:
    """Return whether :func:`publish_table` registered the table. Raise if it was created outside tillbook."""
    qualified_name = get_catalog_name(table)
    if qualified_name is None or not spark.catalog.tableExists(qualified_name):
        return False
    metadata = spark.catalog.getTable(qualified_name)
    if (metadata.tableType, metadata.description) != (
        "EXTERNAL",
        PUBLISHED_TABLE_COMMENT,
    ):
        raise ValueError(
            f"{qualified_name} exists and is not one of this library's tables; choose another name"
        )
    return True


def _build_columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
