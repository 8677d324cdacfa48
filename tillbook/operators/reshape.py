"""DataFrame reshaping: flatten nested data, sanitize column names and truncate timestamps to dates."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

from tillbook.functions.sql_text import quoted
from tillbook.functions.text import (
    sanitize_column_names,
    to_snake_case,
    deduplicate_column_names,
)
from tillbook.functions.times import utc_day_sql

FieldPath = tuple[str, ...]

# Suffixes to try when resolving a source timestamp column, e.g. start_day is derived from start_date.
_TIME_SUFFIXES = ("", "_date", "_timestamp")


def leaf_fields(
    data_type: DataType, path: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    """Recursively yield the path and type of each non-struct field. Arrays are treated as leaves."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from leaf_fields(field.dataType, (*path, field.name))
    else:
        yield path, data_type


def first_element_exprs(
    data_type: DataType, path: str = "", expr: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and SQL expression of each leaf field under ``expr``, selecting the first
    element of any array along the path."""
    if isinstance(data_type, ArrayType):
        yield from first_element_exprs(data_type.elementType, path, f"get({expr}, 0)")
    elif isinstance(data_type, StructType):
        for field in data_type:
            child_path, child_expr = (
                f"{parent}.{field.name}".lstrip(".") for parent in (path, expr)
            )
            yield from first_element_exprs(field.dataType, child_path, child_expr)
    else:
        yield path, expr


def snake_case_fields(schema: StructType, **aliases: str) -> dict[str, str]:
    """Map column names to leaf field paths. Each name is the snake_case path unless an alias is given."""
    alias_by_path = {path: name for name, path in aliases.items()}
    paths = (path for path, _ in leaf_fields(schema))
    return {
        alias_by_path.get(".".join(path), to_snake_case(path)): ".".join(path)
        for path in paths
    }


def flatten_nested(df: DataFrame) -> DataFrame:
    """Flatten structs into ``parent_child`` columns and explode arrays into rows, at any depth.

    Rows with null or empty arrays are preserved. Sibling arrays produce a Cartesian product, while
    the fields of one element stay in the same row. Maps are unchanged. If two paths produce the same
    name, the later one gets a numeric suffix. The plan has one generator per array and no shuffle.
    """
    # Use positional column names until the end to avoid special characters and name collisions.
    paths = [(name,) for name in df.columns]
    data_types = [field.dataType for field in df.schema]
    exprs = [f"_{index}" for index in range(len(paths))]
    df = df.toDF(*exprs)
    while True:
        leaves = [
            (".".join([expr, *map(quoted, subpath)]), (*path, *subpath), leaf_type)
            for expr, path, data_type in zip(exprs, paths, data_types)
            for subpath, leaf_type in leaf_fields(data_type)
        ]
        exprs, paths, data_types = map(list, zip(*leaves))
        df = df.selectExpr(*(f"{expr} AS _{index}" for index, expr in enumerate(exprs)))
        array_indices = [
            index
            for index, data_type in enumerate(data_types)
            if isinstance(data_type, ArrayType)
        ]
        if not array_indices:
            return df.toDF(
                *deduplicate_column_names(["_".join(path) for path in paths])
            )

        exprs = [f"_{index}" for index in range(len(paths))]
        for index in array_indices:
            df = df.selectExpr("*", f"explode_outer(_{index}) AS element_{index}")
            exprs[index], data_types[index] = (
                f"element_{index}",
                data_types[index].elementType,
            )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns so that they are unique and valid in any table format."""
    return df.toDF(*sanitize_column_names(df.columns))


def project(df: DataFrame, columns: Sequence[str], /, **exprs: str) -> DataFrame:
    """Select ``columns`` in order, using the SQL expression in ``exprs`` where one is given."""
    return df.selectExpr(
        *(f"{exprs[name]} AS {name}" if name in exprs else name for name in columns)
    )


def at_day_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns, deriving each missing ``<time>_day`` as the UTC date of its timestamp column."""
    existing_columns = set(df.columns)

    def build_expr(name: str) -> str:
        if name.endswith("_day") and name not in existing_columns:
            for suffix in _TIME_SUFFIXES:
                if (
                    time_column := name.removesuffix("_day") + suffix
                ) in existing_columns:
                    return f"{utc_day_sql(time_column)} AS {name}"
        return name

    return df.selectExpr(*map(build_expr, dict.fromkeys(columns)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema's order and types. Raises if a column is missing."""
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, including nested fields, and fill missing fields with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no tables to combine")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
