"""Eligibility rules for the campaign reward.

A purchase qualifies if it falls within the allowed window of both a card issue date and an app
sign-up date for its card. The two checks are independent, so each card's rows are first aggregated
into two sets of dates. This prevents fan-out in the join to purchases.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.defaults import PURCHASE_CODES
from stampbook.functions.dates import to_calendar_date, days_between
from stampbook.operators.joins import Lookup
from stampbook.operators.ranking import first_per_key
from stampbook.plans.transactions import purchases, filter_valid_cards
from stampbook.sources.warehouse import Warehouse, filter_by_load_date


@dataclass(frozen=True)
class CampaignRules:
    """Campaign eligibility criteria. All bounds are inclusive, and nulls fail every check."""

    scan_start: date = date(2024, 7, 15)
    signup_start: date = date(2024, 7, 22)
    purchase_start: date = date(2024, 7, 22)
    min_amount: float = 30.0
    min_days: int = -2
    max_days: int = 30
    type_codes: tuple[str, ...] = PURCHASE_CODES

    def is_large_enough(self) -> Column:
        return F.col("total_txn_value") >= self.min_amount

    def is_during_campaign(self) -> Column:
        return F.col("transaction_date") >= F.lit(self.purchase_start).cast(
            "timestamp_ntz"
        )

    def is_new_signup(self) -> Column:
        return F.col("created_at") >= F.lit(self.signup_start).cast("timestamp_ntz")

    def is_recent_card(self) -> Column:
        """Check whether the card's eligibility window ends on or after the campaign start."""
        return F.col("assign_date") >= self.purchase_start - timedelta(
            days=self.max_days
        )

    def with_window(self, txn_df: DataFrame) -> DataFrame:
        """Add the date range that must contain both a card issue and a sign-up to qualify.

        Call this before joining to members, so that the range is computed only once per row.
        """
        txn_date = to_calendar_date("transaction_date")
        return txn_df.withColumns(
            {
                "window_start": F.date_sub(txn_date, self.max_days),
                "window_end": F.date_sub(txn_date, self.min_days),
            }
        )


DEFAULT_RULES = CampaignRules()


def has_any_days(days_col: str) -> Column:
    return F.array_size(days_col) > 0


def has_day_in_window(days_col: str) -> Column:
    return F.exists(days_col, _is_in_window)


def filter_days_in_window(days_col: str) -> Column:
    return F.filter(days_col, _is_in_window)


def _is_in_window(day: Column) -> Column:
    return day.between(F.col("window_start"), F.col("window_end"))


def build_member_lookup(
    cards_df: DataFrame, app_members_df: DataFrame, rules: CampaignRules
) -> Lookup:
    """Build a lookup of the cards in either table, with `in_cards` and `in_app` flags.

    `assign_days` and `signup_days` contain only dates recent enough to qualify a purchase, so
    their size is bounded by the campaign length.
    """
    issues_df = filter_valid_cards(cards_df).select(
        "card_no",
        F.lit(True).alias("in_cards"),
        F.when(rules.is_recent_card(), F.col("assign_date")).alias("day"),
    )
    signups_df = app_members_df.where(F.isnotnull("card_id")).select(
        "card_id",
        F.lit(False),
        F.when(rules.is_new_signup(), to_calendar_date("created_at")),
    )
    events_df = issues_df.union(signups_df)
    in_cards = F.col("in_cards")
    day = F.col("day")
    members_df = events_df.groupBy("card_no").agg(
        F.collect_set(F.when(in_cards, day)).alias("assign_days"),
        F.collect_set(F.when(~in_cards, day)).alias("signup_days"),
        F.bool_or(in_cards).alias("in_cards"),
        F.bool_or(~in_cards).alias("in_app"),
    )
    # Size bound: each event adds either one card (two sets of up to 24 bytes) or one date to a set.
    event_count = events_df.count()
    return Lookup.of_rows(
        members_df, ["card_no"], event_count, nested_bytes=48 * event_count
    )


def build_new_member_lookup(
    cards_df: DataFrame, app_members_df: DataFrame, rules: CampaignRules
) -> Lookup:
    """Build a lookup of the cards that have both a recent issue date and a new sign-up."""
    recent_dfs = cards_df.where(rules.is_recent_card()), app_members_df.where(
        rules.is_new_signup()
    )
    return build_member_lookup(*recent_dfs, rules).where(
        has_any_days("assign_days") & has_any_days("signup_days")
    )


def get_candidate_purchases(
    txn_df: DataFrame, rules: CampaignRules, run_day: date | None
) -> DataFrame:
    """Return purchases through `run_day` that pass transaction-level checks, with their windows."""
    loaded_df = filter_by_load_date(txn_df, rules.scan_start, run_day)
    candidates_df = loaded_df.where(
        rules.is_large_enough() & rules.is_during_campaign()
    )
    return rules.with_window(purchases(candidates_df, rules.type_codes))


def get_qualifying_purchases(
    txn_df: DataFrame, member_lookup: Lookup, rules: CampaignRules, run_day: date | None
) -> DataFrame:
    """Return the qualifying purchases loaded through `run_day`, including duplicates.

    Each row has the first and last issue and sign-up dates within its window, and `day_diff`, the
    number of days since that last sign-up.
    """
    issue_days = filter_days_in_window("assign_days")
    signup_days = filter_days_in_window("signup_days")
    member_date_cols = {
        "first_issue": F.array_min(issue_days),
        "last_issue": F.array_max(issue_days),
        "first_signup": F.array_min(signup_days),
        "last_signup": F.array_max(signup_days),
    }
    return (
        member_lookup.attach(get_candidate_purchases(txn_df, rules, run_day), "inner")
        .where(has_day_in_window("assign_days") & has_day_in_window("signup_days"))
        .withColumns(member_date_cols)
        .withColumn(
            "day_diff", days_between("last_signup", "transaction_date").cast("bigint")
        )
    )


def read_qualifying_purchases(
    warehouse: Warehouse, rules: CampaignRules, run_day: date
) -> DataFrame:
    """Read the warehouse tables and apply `get_qualifying_purchases`."""
    member_lookup = build_new_member_lookup(
        warehouse.read("cards"), warehouse.read("app_members"), rules
    )
    return get_qualifying_purchases(
        warehouse.read("txn"), member_lookup, rules, run_day
    )


def first_purchases(qualifying: DataFrame, *per: str) -> DataFrame:
    """Return the purchase with the lowest transaction id for each card and any `per` columns."""
    return first_per_key(qualifying, ["card_no", *per], ["transaction_id"])
