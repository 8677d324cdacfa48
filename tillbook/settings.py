"""Business parameters for the recurring queries and jobs.

Operators take their parameters as arguments. This module defines the defaults used by the finance
team; a TOML file can override any of them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from tillbook.functions.times import Cutoff, WaveCutoff

DEFAULT_REGION_KEY = "default"


@dataclass(frozen=True)
class GracePeriodRule:
    """Regional rule for flagging a missed renewal."""

    days_overdue: int
    """Minimum number of days past the renewal date for a subscription to be flagged."""
    wave_markets_only: bool = False
    unless_retry_planned: bool = False


@dataclass(frozen=True)
class LedgerCheckCutoff:
    """Start cutoff for a region's ledger checks and the timestamp column it applies to."""

    since: WaveCutoff
    cutoff_on: str = "created"


@dataclass(frozen=True)
class Settings:
    """Business dates, cutoffs and markers. A ``date`` is a full UTC day; a ``datetime`` is a UTC instant."""

    as_of: date = date(2025, 1, 15)
    """Reference date that controls and reports use as the current date."""

    launches: Mapping[str, WaveCutoff] = field(
        default_factory=lambda: {
            "AMER": date(2023, 5, 23),
            "LATAM": date(2024, 2, 27),
            "EMEA": {"default": datetime(2024, 5, 20, 23), "WAVE 2": date(2024, 6, 11)},
            "APAC": date(2024, 11, 18),
        }
    )

    # Test users
    test_marker: str = "qa7probe"
    legacy_product_marker: str = "legacy"
    launch_test_region: str = "EMEA"
    launch_test_last_day: WaveCutoff = field(
        default_factory=lambda: {
            "default": date(2024, 5, 20),
            "WAVE 2": date(2024, 6, 10),
        }
    )

    # Controls
    charges_checked_since: WaveCutoff = date(2024, 1, 1)
    extract_checked_since: Mapping[str, LedgerCheckCutoff] = field(
        default_factory=lambda: {
            "LATAM": LedgerCheckCutoff(date(2024, 3, 21), "occurred"),
            "EMEA": LedgerCheckCutoff(
                {"default": date(2024, 5, 20), "WAVE 2": date(2024, 6, 11)}
            ),
            DEFAULT_REGION_KEY: LedgerCheckCutoff(date(2024, 1, 1)),
        }
    )
    tax_on_top_regions: Sequence[str] = ("AMER",)
    grace_rules: Mapping[str, GracePeriodRule] = field(
        default_factory=lambda: {
            "EMEA": GracePeriodRule(16, wave_markets_only=True),
            "LATAM": GracePeriodRule(17, unless_retry_planned=True),
            DEFAULT_REGION_KEY: GracePeriodRule(19),
        }
    )
    renewal_outlook_days: int = 31
    direct_debit_source: str = "IDEAL_RECURRING"
    volume_charges_since: Cutoff = datetime(2024, 6, 10, 23)
    volume_refunds_since: Cutoff = datetime(2024, 6, 20, 23)
    new_wave: str = "WAVE 2"
    recurring_billing_since: Cutoff = datetime(2024, 2, 27, 9)

    # Reports
    settled_summary_since: Cutoff = date(2024, 7, 1)
    detail_since: Cutoff = date(2024, 7, 10)
    price_change_day: date = date(2024, 7, 4)
    funding_mix_days: Sequence[date] = (date(2024, 4, 1), date(2024, 6, 30))
    authorization_since: Cutoff = date(2024, 5, 1)
    new_provider: str = "ALDER"
    new_provider_rollout: Cutoff = date(2024, 6, 24)
    failure_periods_since: date = date(2024, 4, 1)
    new_market: str = "BELGIUM"
    new_market_launch: Cutoff = date(2024, 6, 11)
    new_market_payments_since: Cutoff = date(2024, 6, 10)
    product_family: str = "arena"
    product_family_region: str | None = "LATAM"
    new_product: str = "trio"
    new_product_launch: Cutoff = datetime(2024, 7, 25, 5)

    # Migrations
    legacy_direct_marker: str = "LEGACYWEB_"
    legacy_site: str = "OLD_PORTAL"
    absorbed_realm: str = "harbor"
    absorbing_realm: str = "main"
    replacement_plan_names: Sequence[str] = ("leghb.", "harbor classic")

    # Feeds and analyses
    fx_source_name: str = "rates-feed"
    recovery_scored_since: Cutoff = date(2024, 10, 1)

    def updated(self, overrides: Mapping[str, object]) -> "Settings":
        """Return a copy with ``overrides`` applied. Accepts plain values, such as those parsed from TOML."""
        overrides = dict(overrides)
        for field_name, rule_cls in (
            ("grace_rules", GracePeriodRule),
            ("extract_checked_since", LedgerCheckCutoff),
        ):
            if field_name in overrides:
                overrides[field_name] = {
                    region: rule_cls(**rule)
                    for region, rule in overrides[field_name].items()
                }
        return replace(self, **overrides)


DEFAULTS = Settings()
