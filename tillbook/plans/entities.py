"""Config-driven pipeline that unions, flattens, transforms and writes entity tables.

Unlike the finance models, this pipeline is schema-agnostic, so a new entity or schema version
takes only a few lines of configuration.
"""

import tomllib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.catalog import plan_catalog_flat
from tillbook.models.events import payment_events_flat
from tillbook.operators.reshape import flatten_nested
from tillbook.plans.concurrency import run_concurrently
from tillbook.sources.regional import TableReader, union_markets, union_region_platforms
from tillbook.sources.storage import store_table

DEFAULT_CONFIGURATION = Path(__file__).with_name("entities.toml")
DEFAULT_ENVIRONMENT = "production"

FLAT_CATALOG_TABLE = "plan_catalog_flat"
PARTITION_COLUMNS = ("region", "platform")

Transforms = Mapping[str, Callable[[DataFrame], DataFrame]]
TRANSFORMS: Transforms = {"payment_events": payment_events_flat}


@dataclass(frozen=True)
class Entity:
    """An entity's source configuration: tables by region and platform, or a list of market tables."""

    record: str
    """The field of a message's ``record`` that holds the entity."""
    regions: Mapping[str, Mapping[str, str | None]] = field(default_factory=dict)
    markets: Sequence[str] = ()
    transform: str | None = None

    def __post_init__(self):
        if bool(self.regions) == bool(self.markets):
            raise ValueError(
                f"{self.record} needs source tables, either by region or by market"
            )


@dataclass(frozen=True)
class Environment:
    """Configuration for one environment, with entities keyed by output table name."""

    tenant: str
    entities: Mapping[str, Entity]
    catalog_tables: Sequence[str] = ()
    """The price plan, product and campaign table names, in that order."""

    @classmethod
    def load(
        cls,
        config_path: str | Path = DEFAULT_CONFIGURATION,
        name: str = DEFAULT_ENVIRONMENT,
    ) -> "Environment":
        """Load the named environment from a TOML configuration file."""
        environments = tomllib.loads(Path(config_path).read_text("utf-8"))
        if name not in environments:
            raise ValueError(
                f"{config_path} has no {name!r}, only {', '.join(environments)}"
            )
        env_config = environments[name]
        entities = {
            table: Entity(**{"record": table, **entity_config})
            for table, entity_config in env_config.get("entities", {}).items()
        }
        return cls(**{**env_config, "entities": entities})


def flatten_entity(
    environment: Environment,
    name: str,
    read_table: TableReader,
    transforms: Transforms = TRANSFORMS,
) -> DataFrame:
    """Union and fully flatten an entity's source tables, then apply its transform, if any."""
    entity = environment.entities[name]
    if entity.transform and entity.transform not in transforms:
        raise ValueError(f"{name} names the unknown transform {entity.transform!r}")
    if entity.regions:
        combined_df = union_region_platforms(entity.regions, entity.record, read_table)
    else:
        combined_df = union_markets(
            entity.markets, entity.record, read_table, environment.tenant
        )
    flat_df = flatten_nested(combined_df)
    return (
        flat_df.transform(transforms[entity.transform]) if entity.transform else flat_df
    )


def build_entities(
    spark: SparkSession,
    environment: Environment,
    read_table: TableReader,
    target: str,
    names: Iterable[str] | None = None,
    transforms: Transforms = TRANSFORMS,
) -> dict[str, DataFrame]:
    """Overwrite the named entity tables (all by default) and return them as read back from storage.

    All sources are opened before any write, so an invalid name leaves every table unchanged.
    Entities configured by region are partitioned by region and platform.
    """
    flat_dfs = run_concurrently(
        spark,
        environment.entities if names is None else names,
        lambda name: flatten_entity(environment, name, read_table, transforms),
    )

    def write_entity(name: str) -> DataFrame:
        partition_by = PARTITION_COLUMNS if environment.entities[name].regions else ()
        return store_table(flat_dfs[name], target, name, partition_by)

    return run_concurrently(spark, flat_dfs, write_entity)


def build_flat_catalog(
    environment: Environment, read_table: TableReader, target: str
) -> DataFrame:
    """Overwrite the table of flattened plans, products and campaigns, and return the stored table."""
    catalog_df = plan_catalog_flat(*map(read_table, environment.catalog_tables))
    return store_table(catalog_df, target, FLAT_CATALOG_TABLE)
