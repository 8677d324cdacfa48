"""Tests for regional sources, table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow.parquet import read_metadata

from tests.records import make_df, make_message, make_user, values, write_tables
from tillbook.models.users import users
from tillbook.session import session_settings, apply_default_settings
from tillbook.sources.raw import RawTables
from tillbook.sources.regional import MarketTable, union_markets, union_region_platforms
from tillbook.sources.storage import (
    read_table,
    overwrite_table,
    scratch_folder,
    get_shared_dir,
    store_table,
)


def test_regional_sources_can_be_files_or_catalog_tables(spark, tmp_path):
    write_tables(tmp_path, raw_users=[make_user("in a file")])
    catalog_df = make_df(spark, "raw_users", [make_user("in the catalog")]).drop(
        "source_region", "tenant"
    )
    catalog_df.createOrReplaceTempView("apac_users")
    region_locations = {
        "amer": str(tmp_path / "raw_users.parquet"),
        "APAC": "table:apac_users",
    }
    users_df = users(
        RawTables(spark, locations={"raw_users": region_locations}).read("raw_users")
    )
    assert values(users_df, "region", "user_id") == [
        ("AMER", "in a file"),
        ("APAC", "in the catalog"),
    ]


def test_unknown_table_and_missing_location_errors_include_table_name(spark):
    with pytest.raises(ValueError, match="unknown raw table 'users'"):
        RawTables(spark, "anywhere").read("users")
    with pytest.raises(ValueError, match="no location is given for raw_users"):
        RawTables(spark).read("raw_users")


def test_union_skips_placeholders_and_raises_on_unreadable_tables(spark):
    tables = {
        "amer_users": make_df(
            spark, "raw_users", [make_user(), make_user(), make_message("gone", None)]
        )
    }
    sources = {"amer": {"core": "amer_users", "kids": None}, "apac": {"core": ""}}
    combined_df = union_region_platforms(sources, "user", tables.__getitem__)
    assert (
        values(combined_df, "region", "platform", "userId")
        == [("AMER", "CORE", "u1")] * 2
    )
    with pytest.raises(KeyError):
        union_region_platforms(
            {"emea": {"core": "missing"}}, "user", tables.__getitem__
        )
    with pytest.raises(ValueError, match="no tables"):
        union_region_platforms({"apac": {"core": ""}}, "user", tables.__getitem__)


def test_missing_market_is_inferred_from_table_name(spark):
    rows = [make_user("a") | {"tenant": "kids"}, make_user("b") | {"market": "emea"}]
    table_name = "lake.raw_zone_1_a.raw_any_latam_user_entities_v2"
    combined_df = union_markets(
        [table_name], "user", lambda _: make_df(spark, "raw_users", rows), "core"
    )
    assert values(combined_df, "userId", "tenant", "market") == [
        ("a", "core", "latam"),
        ("b", "core", "emea"),
    ]
    with pytest.raises(ValueError, match="shows no market"):
        MarketTable.parse("lake.raw_users")


def test_store_table_overwrites_all_partitions_and_preserves_sibling_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the library's")
    schema = "region string, n int"
    output_dir = str(tmp_path)
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        store_table(
            make_df(spark, schema, [("AMER", 1), ("EMEA", 1)]),
            output_dir,
            "t",
            ["region"],
        )
        stored_df = store_table(
            make_df(spark, schema, [("EMEA", 2)]), output_dir, "t", ["region"]
        )
    assert values(stored_df) == [("EMEA", 2)]
    assert (tmp_path / "notes.txt").exists()


def test_catalog_overwrite_replaces_schema_and_rejects_unowned_tables(spark, tmp_path):
    spark.sql(f"CREATE DATABASE shared LOCATION '{tmp_path}'")
    store_table(
        make_df(spark, "n int, region string", [(1, "AMER")]),
        "table:shared",
        "ours",
        ["region"],
    )
    store_table(
        make_df(spark, "note string, region string", [("new", "EMEA")]),
        "table:shared",
        "ours",
        ["region"],
    )
    assert values(spark.table("shared.ours")) == [("new", "EMEA")]
    spark.range(3).write.saveAsTable("shared.theirs")
    with pytest.raises(ValueError, match="not one of this library's"):
        overwrite_table(spark.range(1), "table:shared", "theirs")
    assert spark.table("shared.theirs").count() == 3


def test_read_named_merges_source_and_declared_schemas(spark, tmp_path):
    source_df = spark.sql(
        "SELECT struct(struct('u1' AS userId, array('a') AS badges) AS user) AS record"
    )
    source_df.write.parquet(str(tmp_path / "raw_users.parquet"))
    users_df = RawTables(spark, str(tmp_path)).read_named("raw_users")
    assert values(users_df, "record.user.badges", "record.user.email") == [
        (["a"], None)
    ]


def test_write_settings_apply_only_to_library_writes(spark, tmp_path):
    session = apply_default_settings(spark.newSession())
    overwrite_table(session.sql("SELECT now() AS t"), str(tmp_path), "t")
    assert session.conf.get("spark.sql.parquet.outputTimestampType", None) is None
    assert (
        read_metadata(next(tmp_path.glob("t/*.parquet"))).schema.column(0).physical_type
        == "INT64"
    )


def test_read_table_rejects_partially_written_table(spark, tmp_path):
    failing_df = spark.range(8).filter("assert_true(id < 7) IS NULL")
    with pytest.raises(Exception, match="is not true"):
        overwrite_table(failing_df, str(tmp_path), "t")
    with pytest.raises(FileNotFoundError, match="missing or incomplete"):
        read_table(spark, str(tmp_path), "t", failing_df.schema)


def test_scratch_folder_uses_shared_dir_and_cleanup_preserves_siblings(spark, tmp_path):
    (tmp_path / "another job").mkdir()
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with scratch_folder(spark, "work") as scratch_dir:
                overwrite_table(spark.range(1), scratch_dir, "t")
                assert Path(scratch_dir).parent == tmp_path
    assert [path.name for path in tmp_path.iterdir()] == ["another job"]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1g")
    apply_default_settings(session)
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "1g"
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "2"
