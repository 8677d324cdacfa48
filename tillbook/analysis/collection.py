"""Payment collection metrics: settlement delays and recovery of declined payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import isin_optional
from tillbook.functions.times import Cutoff, on_or_after
from tillbook.models.terms import ATTEMPT_TYPES
from tillbook.operators.joins import lookup
from tillbook.sources.storage import materialize

QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# (grouping columns, prior weight), from coarsest to finest. Each level uses the previous estimate
# as its prior, with the weight as a pseudo-count, so a rare reason or provider cannot skew a score.
RECOVERY_LEVELS = (
    (("first_reason",), 4),
    (("first_reason", "payment_provider", "payment_type"), 200),
)
PRIOR_PROBABILITY = 0.5


def settlement_delay_quantiles(
    events: DataFrame, payment_methods: DataFrame
) -> DataFrame:
    """Compute settlement delay quantiles and the maximum delay per provider and funding source.

    The delay is the number of seconds from a payment's first pending to its first successful event.
    Quantiles are approximated with mergeable sketches; the count and maximum are exact. Duplicate
    events do not affect the result.
    """

    def first_event_micros_sql(event_type: str) -> str:
        return f"min(unix_micros(occurred)) FILTER (WHERE event_type = '{event_type}')"

    delays = (
        events.filter(isin_optional("event_type", ["PENDING", "SUCCESSFUL"]))
        .groupBy("transaction_id", "payment_provider", "payment_method_id")
        .agg(
            F.expr(
                f"({first_event_micros_sql('SUCCESSFUL')} - {first_event_micros_sql('PENDING')}) / 1000000 AS seconds"
            )
        )
        .filter("seconds >= 0")
    )
    funding_sources = payment_methods.select("payment_method_id", "funding_source")
    approx_quantiles = F.percentile_approx(
        "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup(delays, funding_sources, "payment_method_id")
        .groupBy("payment_provider", "funding_source")
        .agg(
            F.count("*").alias("transaction_count"),
            approx_quantiles.alias("estimates"),
            F.max("seconds").alias("longest_seconds"),
        )
        .selectExpr(
            "payment_provider",
            "funding_source",
            "transaction_count",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
            "longest_seconds",
        )
    )


def retry_cases(events: DataFrame) -> DataFrame:
    """Return payments that were declined and retried, with their first decline reason and outcome.

    ``recovered`` is null until a payment succeeds or fails permanently.
    """
    is_retry = "event_type = 'RETRYING'"
    return (
        events.filter(isin_optional("event_type", ATTEMPT_TYPES))
        .filter("created IS NOT NULL")
        .groupBy("created", "transaction_id", "payment_provider", "payment_type")
        .agg(
            F.expr(f"bool_or({is_retry}) AS retried"),
            F.expr(
                f"min_by(reason, transition_index) FILTER (WHERE {is_retry}) AS first_reason"
            ),
            F.expr(
                f"bool_or(event_type = 'SUCCESSFUL') FILTER (WHERE NOT {is_retry}) AS recovered"
            ),
        )
        .filter("retried")
        .drop("retried")
    )


def retry_recovery_scores(events: DataFrame, scored_since: Cutoff) -> DataFrame:
    """Estimate the recovery probability of each retried payment created on or after the cutoff.

    The probability is the smoothed recovery rate of similar, earlier payments. It uses only features
    known at the first decline, and is deterministic because it is computed from counts.
    """
    retried_payments = materialize(retry_cases(events))
    in_scoring_period = on_or_after("created", scored_since)
    history = retried_payments.filter(~in_scoring_period).filter(
        "recovered IS NOT NULL"
    )
    overall_rate = history.selectExpr(
        "try_divide(count_if(recovered), count(*))"
    ).scalar()

    scored = retried_payments.filter(in_scoring_period).withColumn(
        "recovery_probability", F.coalesce(overall_rate, F.lit(PRIOR_PROBABILITY))
    )
    for features, prior_weight in RECOVERY_LEVELS:
        # A struct key makes the join null-safe, so payments with a null reason still match.
        join_key = F.struct(*features).alias("similar")
        outcome_counts = history.groupBy(join_key).agg(
            F.count_if("recovered").alias("recoveries"), F.count("*").alias("cases")
        )
        smoothed_rate = F.expr(
            f"(coalesce(recoveries, 0) + {prior_weight} * recovery_probability)"
            f" / (coalesce(cases, 0) + {prior_weight})"
        )
        scored = (
            lookup(scored.select("*", join_key), outcome_counts, "similar")
            .withColumn("recovery_probability", smoothed_rate)
            .drop(*outcome_counts.columns)
        )
    return scored.select(
        "transaction_id", "first_reason", "recovered", "recovery_probability"
    )
