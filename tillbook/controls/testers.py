"""Controls for test data in production: test subscriptions and unflagged test accounts."""

from pyspark.sql import DataFrame

from tillbook.functions.text import contains_ignore_case, names, isin_optional
from tillbook.functions.times import WaveCutoff, on_or_before
from tillbook.models.terms import IS_DIRECT
from tillbook.operators.joins import semi_join

SUSPECT_COLUMNS = names("""
    global_subscription_id region user_id email launch_wave product_type product_name plan_market
    status
""")


def suspected_test_subscriptions(
    subscriptions: DataFrame,
    region: str,
    last_test_day: WaveCutoff,
    test_email_marker: str,
    legacy_product_marker: str,
) -> DataFrame:
    """Return a region's active direct subscriptions that belong to a tester or predate the launch.

    Legacy products are excluded: they were migrated from an older service, so earlier starts are valid.
    """
    return (
        subscriptions.filter(isin_optional("region", [region]))
        .filter(f"status = 'ACTIVE' AND {IS_DIRECT}")
        .filter(~contains_ignore_case("product_name", legacy_product_marker))
        .filter(
            contains_ignore_case("email", test_email_marker)
            | on_or_before("start_date", last_test_day)
        )
        .selectExpr(*SUSPECT_COLUMNS)
    )


def unflagged_test_users(testers: DataFrame, emails: DataFrame) -> DataFrame:
    """Return the testers listed in ``emails`` whose test flag is null."""
    unflagged = testers.filter("test_user IS NULL")
    return semi_join(unflagged, emails, "email").selectExpr(*testers.columns)
