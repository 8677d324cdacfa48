"""Flatten entities from their message envelopes and union regional tables."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import (
    case_when_sql,
    coalesce_sql,
    literal,
    alias_expressions,
)
from tillbook.functions.text import isin_optional
from tillbook.operators.reshape import union_all

log = logging.getLogger(__name__)

REGIONS = ("AMER", "LATAM", "EMEA", "APAC")


class RegionSlice(NamedTuple):
    """Reference to one region's rows in a multi-region table."""

    table: str
    region: str


TableReader = Callable[[str], DataFrame | RegionSlice]
"""Reads a table by name, like ``spark.read.table``, or returns a ``RegionSlice`` of a shared table."""


class MarketTable(NamedTuple):
    """Parsed components of a table name such as ``billing.raw_core_emea_payment_methods``."""

    tenant: str
    market: str
    subject: str

    @classmethod
    def parse(cls, name: str) -> "MarketTable":
        match = re.fullmatch("raw_([^_]+)_([^_]+)_(.+)", name.rpartition(".")[2])
        if not match:
            raise ValueError(
                f"{name!r} shows no market; expected raw_<tenant>_<market>_<subject>"
            )
        return cls(*match.groups())


def flatten_entity(
    messages_df: DataFrame, entity: str, *envelope_exprs: str, key: str = ""
) -> DataFrame:
    """Select ``envelope_exprs`` followed by the fields of ``record.<entity>`` as top-level columns.

    Tombstones are filtered out: messages where the entity, or its ``key`` field if specified,
    is null.
    """
    payload_column = f"record.{entity}"
    required_column = f"{payload_column}.{key}" if key else payload_column
    return messages_df.filter(f"{required_column} IS NOT NULL").selectExpr(
        *envelope_exprs, f"{payload_column}.*"
    )


def union_regions(dfs_by_region: Mapping[str, DataFrame]) -> DataFrame:
    """Union regional tables or streams, tagging each row with its ``source_region``.

    The tag is a literal, so filtering by region prunes the other tables from the query plan.
    """
    return union_all(
        df.withColumn("source_region", F.lit(region.upper()))
        for region, df in dfs_by_region.items()
    )


def union_region_platforms(
    sources: Mapping[str, Mapping[str, str | None]],
    entity: str,
    read_table: TableReader,
) -> DataFrame:
    """Union an entity across source tables, tagging rows with their uppercase region and platform.

    A platform without a table name is a placeholder and is skipped. An unreadable table fails
    the job, since omitting a region would silently understate all downstream results.
    """
    tagged_tables = []
    for region, platforms in sources.items():
        for platform, table in platforms.items():
            if table:
                tagged_tables.append(
                    (table, {"region": region.upper(), "platform": platform.upper()})
                )
            else:
                log.info(
                    "%s has no table yet for %s, platform %s", entity, region, platform
                )
    return union_all(
        flatten_entity(messages_df, entity, "_tags.*")
        for messages_df in _read_tagged_tables(tagged_tables, read_table)
    )


def union_markets(
    tables: Sequence[str], entity: str, read_table: TableReader, tenant: str
) -> DataFrame:
    """Union an entity across market tables, including each message's key and headers.

    Every row is assigned to ``tenant``. A null market defaults to the market in the table name.
    """
    tagged_tables = [
        (table, {"market": MarketTable.parse(table).market}) for table in tables
    ]
    envelope_exprs = alias_expressions(
        tenant=literal(tenant), market=coalesce_sql("market", "_tags.market")
    )
    return union_all(
        flatten_entity(
            messages_df, entity, "message_key", *envelope_exprs, "kafka_headers.*"
        )
        for messages_df in _read_tagged_tables(tagged_tables, read_table)
    )


def _read_tagged_tables(
    tagged_tables: Sequence[tuple[str, Mapping[str, str]]], read_table: TableReader
) -> Iterator[DataFrame]:
    """Yield DataFrames with their tags in a ``_tags`` struct. Regions in the same table share one scan."""
    shared_table_tags = defaultdict(lambda: defaultdict(list))
    for table, tags in tagged_tables:
        struct_expr = f"struct({', '.join(alias_expressions(**{name: literal(value) for name, value in tags.items()}))})"
        source = read_table(table)
        if isinstance(source, RegionSlice):
            shared_table_tags[source.table][source.region].append(struct_expr)
        else:
            yield source.selectExpr("*", f"{struct_expr} AS _tags")
    for table, tags_by_region in shared_table_tags.items():
        tags_array_expr = case_when_sql(
            (f"source_region = {literal(region)}", f"array({', '.join(struct_exprs)})")
            for region, struct_exprs in tags_by_region.items()
        )
        yield read_table(table).filter(
            isin_optional("source_region", tags_by_region)
        ).selectExpr("*", f"explode({tags_array_expr}) AS _tags")
