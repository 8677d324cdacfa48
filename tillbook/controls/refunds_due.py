"""Controls that list charges due for a refund."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import to_cents
from tillbook.functions.text import contains_ignore_case, names
from tillbook.models.ledger import refund_totals, with_refunds
from tillbook.operators.joins import semi_join, flag_matches, allow_skew_split
from tillbook.operators.ranking import latest_per_key

TEST_REFUND_COLUMNS = names("""
    region user_id email provider_reference merchant_account currency_code payment_method_type
    funding_source billed_amount total_refunded refund_amount
""")

REFUND_DUE_COLUMNS = names("""
    transaction_id transition_index region created occurred user_id global_subscription_id
    provider_reference merchant_account payment_provider payment_method_type funding_source
    plan_market product_name plan_price currency_code billed_amount tax_amount revenue_amount
    total_refunded refund_amount
""")

LATE_CHARGE_COLUMNS = names("""
    transaction_id region user_id global_subscription_id termination_date invoice_start invoice_end
    occurred provider_reference merchant_account payment_provider price_plan_id product_name
    currency_code billed_amount
""")

BALANCE_COLUMNS = ("total_refunded", "refund_amount")

_IS_OPEN_CHARGE = "event_type = 'SUCCESSFUL' AND refund_amount < 0"


def get_open_balances(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return successful charges that have not been fully refunded.

    ``refund_amount`` is the outstanding balance, negative to match the sign of a refund.
    """
    return _with_balances(lines, refunds).filter(_IS_OPEN_CHARGE)


def refunds_due_test_accounts(
    ledger: DataFrame,
    refunds: DataFrame,
    users: DataFrame,
    test_marker: str,
    legacy_marker: str,
) -> DataFrame:
    """Return outstanding refunds for test users, identified by ``test_marker`` in the payer's email.

    Legacy products are excluded because they are the testers' real, personal subscriptions.
    """
    test_users = users.filter(contains_ignore_case("email", test_marker)).select(
        "user_id", F.lower("email").alias("email")
    )
    non_legacy_lines = ledger.filter(
        ~contains_ignore_case("product_name", legacy_marker)
    ).drop("email")
    balances = get_open_balances(
        non_legacy_lines.join(allow_skew_split(test_users), "user_id"), refunds
    )
    return balances.selectExpr(*TEST_REFUND_COLUMNS).distinct()


def refunds_due_by_reference(
    ledger: DataFrame, refunds: DataFrame, references: DataFrame
) -> DataFrame:
    """Return outstanding refunds for charges with the given provider references."""
    matched_lines = semi_join(ledger, references, "provider_reference")
    return get_open_balances(matched_lines, refunds).selectExpr(*REFUND_DUE_COLUMNS)


def charges_after_termination(ledger: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return outstanding refunds for billing periods that began after the subscription was terminated.

    A period that only extends past the termination was billed correctly. Payments are deduplicated
    to their first success event, so the ledger may contain duplicates.
    """
    late_charges = ledger.filter(
        "event_type = 'SUCCESSFUL' AND subscription_status = 'TERMINATED' AND termination_date < invoice_start"
    ).selectExpr(*LATE_CHARGE_COLUMNS, "-transition_index AS earliness")
    charges = allow_skew_split(
        latest_per_key(late_charges, ["transaction_id"], ["earliness"])
    )
    balances = _with_balances(
        charges.selectExpr("*", "transaction_id AS event_id"), refunds
    )
    return balances.filter("refund_amount < 0").selectExpr(
        *LATE_CHARGE_COLUMNS, *BALANCE_COLUMNS
    )


def refund_controls(
    ledger: DataFrame,
    is_overbilled: Column,
    users: DataFrame,
    references: DataFrame,
    test_marker: str,
    legacy_marker: str,
) -> DataFrame:
    """Run the refund controls on either ledger in one pass, returning a row per line and matching ``control``.

    ``OVERBILLED`` lines have no refunded amount. ``TEST_ACCOUNT`` and ``LISTED_REFERENCE`` lines are
    charges that have not been fully refunded. Refund totals are computed from the same ledger.
    """
    lines = _with_balances(
        ledger.filter(is_overbilled | F.expr("event_type = 'SUCCESSFUL'")),
        refund_totals(ledger),
    )
    lines = flag_matches(
        lines,
        users.filter(contains_ignore_case("email", test_marker)).select("user_id"),
        "user_id",
        "is_tester",
    )
    lines = flag_matches(lines, references, "provider_reference", "is_listed")
    control_conditions = {
        "OVERBILLED": is_overbilled & F.expr("total_refunded = 0"),
        "TEST_ACCOUNT": F.expr(f"{_IS_OPEN_CHARGE} AND is_tester")
        & ~contains_ignore_case("product_name", legacy_marker),
        "LISTED_REFERENCE": F.expr(f"{_IS_OPEN_CHARGE} AND is_listed"),
    }
    control = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in control_conditions.items())
        )
    )
    return lines.select(
        control.alias("control"), *ledger.columns, *BALANCE_COLUMNS
    ).filter("control IS NOT NULL")


def _with_balances(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    refund_amount = -(to_cents("billed_amount") + to_cents("total_refunded")) / 100
    return with_refunds(lines, refunds).withColumn("refund_amount", refund_amount)
