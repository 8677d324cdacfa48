"""Parquet table I/O and scratch directories on any Hadoop-compatible file system."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.sql_text import quoted
from tillbook.session import is_local, own_write
from tillbook.sources.catalog import (
    get_catalog_name,
    resolve_table_location,
    publish_table,
    resolve_table,
)

SHARED_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
COMPACT_CODEC = "zstd"


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def overwrite_table(
    df: DataFrame,
    location: str,
    name: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> None:
    """Overwrite the table ``name`` in a directory or database.

    Nothing else in the directory is modified. The success marker is written only after the whole
    table, and a retry after an interruption starts from scratch, so rows are never duplicated.
    ``compact`` selects zstd compression, unless the session explicitly sets a codec.
    """
    spark = df.sparkSession
    table = resolve_table(location, name)
    codec_options = (
        {"compression": spark.conf.get(CODEC_SETTING, COMPACT_CODEC)} if compact else {}
    )
    with own_write(spark):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .options(**codec_options)
            .partitionBy(*partition_by)
            .parquet(resolve_table_location(spark, table))
        )
    publish_table(spark, table, df.schema, partition_by)


def read_table(
    spark: SparkSession, location: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table written by :func:`overwrite_table`. Raise if it is missing or partially written."""
    table = resolve_table(location, name)
    path = resolve_table_location(spark, table)
    if not has_files(spark, join_path(path, SUCCESS_MARKER)):
        raise FileNotFoundError(
            f"{path} is missing or incomplete; run the job that builds it"
        )
    if catalog_name := get_catalog_name(table):
        spark.catalog.refreshTable(catalog_name)
    df = (
        spark.table(catalog_name)
        if catalog_name
        else spark.read.schema(schema).parquet(path)
    )
    # Restore the column order, since Spark moves partition columns to the end.
    return (
        df if df.columns == schema.names else df.selectExpr(*map(quoted, schema.names))
    )


def store_table(
    df: DataFrame,
    location: str,
    name: str,
    partition_by: Sequence[str] = (),
    compact: bool = False,
) -> DataFrame:
    """Overwrite a table and read it back."""
    overwrite_table(df, location, name, partition_by, compact)
    return read_table(df.sparkSession, location, name, df.schema)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a file, overwriting any existing content."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`, or return an empty string if it is missing."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def has_files(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def has_parquet_file(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory contains a Parquet file. Listing stops at the first match."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return False
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if statuses.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_complete_tables(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the tables directly under a directory that have a success marker."""
    file_system, marker_pattern = get_hadoop_fs_and_path(
        spark, join_path(directory, "*", SUCCESS_MARKER)
    )
    markers = file_system.globStatus(marker_pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a temporary folder, which goes when the process
    ends. On a cluster that would lose data with the first lost machine, so there the setting is required.
    """
    configured_dir = (
        spark.conf.get(SHARED_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return join_path(get_shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory for intermediate tables and delete it on exit."""
    scratch_dir = make_unique_path(spark, label)
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        file_system.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    spark_context = df.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
