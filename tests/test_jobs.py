"""Test reruns, run history and configuration for the batch jobs and CLI."""

from datetime import datetime

import pytest
from pyspark.sql.types import ArrayType

from tests.comparison import assert_same_rows
from tests.records import (
    make_amount,
    make_books,
    make_df,
    make_message,
    paid,
    make_payment,
    plan,
    make_subscription,
    make_user,
    values,
)
from tillbook import cli
from tillbook.models.books import Books
from tillbook.models.schemas import LEDGER
from tillbook.plans import assurance, entities, packs, queries, views
from tillbook.plans.refresh import describe_models, refresh_models
from tillbook.registry import QUERIES
from tillbook.sources.schemas import (
    LONG,
    REGIONAL_MESSAGE,
    STRING,
    struct_array,
    struct,
)

MORNING = datetime(2025, 1, 15, 6)
EVENING = datetime(2025, 1, 15, 18)


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory) -> Books:
    return make_books(
        spark,
        tmp_path_factory.mktemp("raw"),
        raw_price_plans=[plan(1), plan(2, "FRANCE")],
        raw_users=[make_user(), make_user()],
        raw_subscriptions=[
            make_subscription(renews="2025-02-01"),
            make_subscription("s2", region="AMER"),
        ],
        raw_transactions=[
            make_payment("a", paid()),
            make_payment("b", paid(), amountDetails=make_amount(1500)),
            make_payment("c", paid(), of="s2", region="AMER"),
        ],
    )


@pytest.fixture(scope="module")
def models_dir(books, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("models"))
    refresh_models(refresh_models(books, output_dir), output_dir)
    return output_dir


@pytest.fixture(scope="module")
def stored(books, models_dir) -> Books:
    return books.stored_in(models_dir)


def test_refresh_overwrites_previous_output(books, stored):
    assert values(describe_models(stored)) == [
        ("payment_methods_model", 0, 0, 0),
        ("plan_catalog", 2, 2, None),
        ("subscriptions_model", 2, 2, 1),
        ("transaction_ledger", 3, 3, 1),
        ("users_model", 1, 1, 1),
    ]
    for model in ("ledger", "events", "status"):
        assert_same_rows(getattr(stored, model), getattr(books, model))
        assert not any("raw_" in file for file in getattr(stored, model).inputFiles())


def test_control_history_appends_idempotently_and_can_be_reset(spark, stored, tmp_path):
    def get_overbilled_counts_by_run() -> list[tuple]:
        runs_df = assurance.describe_control_runs(spark, str(tmp_path))
        hour_expr = "unix_seconds(run_timestamp) DIV 3600 % 24"
        counts = values(runs_df, "control", hour_expr, "exception_count")
        assert {control for control, *_ in counts} == assurance.CONTROLS.keys()
        return [row[1:] for row in counts if row[0] == "overbilled_charges"]

    for run_time in (MORNING, EVENING, EVENING):
        assurance.run_assurance_controls(stored, str(tmp_path), run_time)
    assert get_overbilled_counts_by_run() == [(6, 1), (18, 1)]

    history_df = spark.read.parquet(str(tmp_path / "partner_addon_partial_refunds"))
    assert history_df.isEmpty() and history_df.columns == [
        "run_timestamp",
        *LEDGER.names,
        "run",
    ]

    assurance.run_assurance_controls(stored, str(tmp_path), EVENING, reset=True)
    assert get_overbilled_counts_by_run() == [(18, 1)]


def test_control_output_matches_declared_schema(spark, stored):
    for control in assurance.CONTROLS.values():
        assert (
            control.find(spark, stored).schema.simpleString()
            == control.schema.simpleString()
        )


def test_report_pack_is_partitioned_by_region_and_overwritten_on_rerun(
    spark, stored, tmp_path
):
    pack = {
        "detail": QUERIES["transaction_detail"],
        "royalties": QUERIES["royalties_report"],
    }
    packs.write_pack(stored, pack, str(tmp_path))
    written_reports = packs.write_pack(stored, pack, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("detail/region=*")) == [
        "region=AMER",
        "region=EMEA",
    ]
    counts = [row[2] for row in values(packs.summarize_pack(spark, written_reports))]
    assert counts == [1, 0, 2, 0] + [0, 0, 0, 0]


def test_views_can_be_reregistered_with_region_filter(stored):
    count_query = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views.VIEWS
    )
    assert values(views.query_finance_views(stored, count_query)) == [(2, 2, 3, 2, 3)]
    assert values(views.query_finance_views(stored, count_query, region="amer")) == [
        (2, 1, 1, 1, 1)
    ]


def test_new_entity_requires_only_configuration(spark, tmp_path):
    config_path = tmp_path / "entities.toml"
    config_path.write_text("""
        [trial]
        tenant = "core"
        entities.voucher = { regions = { emea = { kids = "vouchers" } }, transform = "shout" }
        entities.mistyped = { regions = { emea = { kids = "vouchers" } }, transform = "shuot" }
        [empty]
        tenant = "core"
        entities.voucher = { markets = [] }
    """)
    vouchers_df = spark.sql(
        "SELECT struct(struct(array('a', 'b') AS codes) AS voucher) AS record"
    )
    transforms = {
        "shout": lambda df: df.selectExpr("region", "platform", "upper(codes) AS code")
    }

    def build(*names: str):
        environment = entities.Environment.load(config_path, "trial")
        return entities.build_entities(
            spark, environment, lambda _: vouchers_df, str(tmp_path), names, transforms
        )

    with pytest.raises(ValueError, match="unknown transform"):
        build("voucher", "mistyped")
    assert not (tmp_path / "voucher").exists()
    assert values(build("voucher")["voucher"]) == [
        ("EMEA", "KIDS", "A"),
        ("EMEA", "KIDS", "B"),
    ]
    with pytest.raises(ValueError, match="needs source tables"):
        entities.Environment.load(config_path, "empty")
    with pytest.raises(ValueError, match="only trial, empty"):
        entities.Environment.load(config_path)


def test_payments_v2_build_flattens_undeclared_fields(spark, tmp_path):
    invoice_lines_type = struct_array(amount=LONG, codes=ArrayType(STRING))
    schema = struct(
        REGIONAL_MESSAGE,
        record=struct(transaction=struct(id=STRING, invoiceLines=invoice_lines_type)),
    )
    rows = [
        make_message(
            "a",
            "transaction",
            {"id": "a", "invoiceLines": [{"amount": 5, "codes": ["x", "y"]}, {}]},
        ),
        make_message("b", "transaction", {"id": None}, region="AMER"),
        make_message("gone", None),
    ]
    make_df(spark, schema, rows).write.parquet(
        str(tmp_path / "raw_transactions_v2.parquet")
    )
    flat_df = queries.payments_v2_build(spark, tmp_path)
    assert values(
        flat_df, "message_key", "market", "invoiceLines_amount", "invoiceLines_codes"
    ) == [
        ("a", "emea", None, None),
        ("a", "emea", 5, "x"),
        ("a", "emea", 5, "y"),
        ("b", "amer", None, None),
    ]


def test_monthly_report_prunes_other_partitions(spark, tmp_path):
    payments = [
        make_payment(day, paid(), created=day)
        for day in ("2024-11-30", "2024-12-01", "2025-01-01")
    ]
    stored = refresh_models(
        make_books(spark, tmp_path / "raw", raw_transactions=payments), str(tmp_path)
    )
    # Deliberately corrupt the other partitions so the report fails if it reads either one.
    for other_month in ("2024-11-01", "2025-01-01"):
        (file,) = tmp_path.glob(
            f"transaction_ledger/invoice_month={other_month}/*.parquet"
        )
        file.write_text("spoilt")
    assert values(QUERIES["royalties_report"](spark, stored), "total") == [9.99]


def test_loading_incomplete_refresh_raises(books, tmp_path, monkeypatch):
    refresh_models(books, str(tmp_path), with_ledger=False)
    assert "subscriptions" in books.stored_in(str(tmp_path)).stored
    monkeypatch.setattr(Books, "ledger_of", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh_models(books, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="incomplete"):
        books.stored_in(str(tmp_path))


def test_cli_lists_all_queries(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_cli_reads_sources_and_settings_from_config_file(spark, books, tmp_path):
    config_path = tmp_path / "finance.toml"
    config_path.write_text(f"""
        [sources]
        folder = "{books.raw.folder}"
        [settings]
        as_of = 2025-02-03
        grace_rules.default = {{ days_overdue = 2 }}
    """)
    command = ["query", "unbilled_subscriptions", "--output", str(tmp_path)]
    for options, expected in [([], ["s1"]), (["--as-of", "2025-02-02"], [])]:
        cli.main(["--config", str(config_path), *options, *command], spark)
        result_df = spark.read.parquet(str(tmp_path / "unbilled_subscriptions"))
        assert values(result_df, "global_subscription_id") == expected


def test_cli_runs_sql_using_only_stored_models(spark, models_dir, capsys):
    cli.main(
        ["--models", models_dir, "sql", "SELECT sum(billed_minor) FROM ledger"], spark
    )
    assert "3498" in capsys.readouterr().out
