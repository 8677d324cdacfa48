"""The user model and test account detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.sql_text import alias_expressions
from tillbook.functions.text import contains_ignore_case
from tillbook.models.schemas import USERS
from tillbook.operators.reshape import snake_case_fields
from tillbook.sources.regional import flatten_entity
from tillbook.sources.schemas import USER


def flatten_user_messages(raw_users: DataFrame) -> DataFrame:
    """Flatten each message for a non-deleted user into one row. Filters are pushed down to the scan."""
    return (
        flatten_entity(raw_users, "user", "source_region", "tenant", key="userId")
        .selectExpr(
            "tenant",
            *alias_expressions(region="source_region", **snake_case_fields(USER))
        )
        .selectExpr(*USERS.names)
    )


def users(raw_users: DataFrame) -> DataFrame:
    """Return non-deleted users, deduplicated by user ID."""
    return flatten_user_messages(raw_users).dropDuplicates(["user_id"])


def flag_test_users(users: DataFrame, email_marker: str) -> DataFrame:
    """Return users who have the test flag set or whose email address contains ``email_marker``."""
    return users.filter(
        contains_ignore_case("email", email_marker) | F.col("test_user")
    ).drop("tenant")
