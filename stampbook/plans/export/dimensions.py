"""Dimension tables for the export: product groups, contacts and outlets."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook.concurrency import run_concurrently
from stampbook.defaults import DEFAULT_RUN_DATE, VIRTUAL_TERMINALS
from stampbook.functions.identity import user_identity
from stampbook.functions.numbers import truncated_number
from stampbook.operators.joins import Lookup
from stampbook.operators.stacking import union_tables_with_source
from stampbook.plans.merchants.sites import build_terminal_chains
from stampbook.plans.transactions import filter_valid_cards
from stampbook.sinks.rejects import RejectsWriter
from stampbook.sources.warehouse import Warehouse

GROUP_LABELS = ("category", "sub_category", "product_type")


def build_group_dimension(product_groups: DataFrame) -> DataFrame:
    """Return product groups that have a numeric code, with the code truncated to an integer."""
    code = truncated_number("group_code").alias("group_code")
    return product_groups.select(code, *GROUP_LABELS).where(F.isnotnull("group_code"))


def filter_reachable_contacts(contacts: DataFrame) -> DataFrame:
    """Keep contacts with a valid card and an email or mobile. Empty strings count as present."""
    return filter_valid_cards(
        contacts.where(F.isnotnull("email") | F.isnotnull("mobile"))
    )


def is_included_terminal(excluded_terminals: Iterable[str]) -> Column:
    """Check that the terminal ID is non-null and not excluded, without trimming its padding."""
    return F.isnotnull("terminal_id") & ~F.col("terminal_id").isin(*excluded_terminals)


def build_outlet_dimension(outlets: DataFrame, terminal_chains: DataFrame) -> DataFrame:
    """Left join outlet locations to their terminals. Outlets with no location row are omitted."""
    return (
        outlets.drop("snapshot_date")
        .join(terminal_chains, "outlet_id", "left")
        .select(
            "outlet_id",
            "latitude",
            "longitude",
            F.col("partner_id").alias("participant_id"),
            F.col("partner_name").alias("participant_name"),
            "outlet_name",
            "terminal_id",
        )
    )


@dataclass(frozen=True)
class Dimensions:
    """The three dimension tables, each also available as a lookup with one row per join key.

    The tables may contain duplicate keys, and each duplicate repeats line items in the export. The
    lookups store a match count instead, which avoids join fan-out. They are built lazily and can be
    reused across days and batches. Callers can also construct an instance from any three compatible
    tables. `stored_contacts` is the raw contacts snapshot, retained for validation.
    """

    groups: DataFrame
    contacts: DataFrame
    outlets: DataFrame
    stored_contacts: DataFrame | None = None

    @classmethod
    def read(
        cls,
        warehouse: Warehouse,
        snapshot_day: date,
        hierarchy_day: date | None = None,
        excluded_terminals: Iterable[str] = VIRTUAL_TERMINALS,
    ) -> "Dimensions":
        """Read the snapshots for `snapshot_day`. The merchant hierarchy may use a different day."""
        hierarchy_day = hierarchy_day or snapshot_day
        terminals = warehouse.snapshot("terminals", hierarchy_day)
        terminal_chains = build_terminal_chains(
            terminals.where(is_included_terminal(excluded_terminals)),
            warehouse.snapshot("participants", hierarchy_day),
        )
        contacts = warehouse.snapshot("contacts", snapshot_day)
        return cls(
            groups=build_group_dimension(
                warehouse.snapshot("product_groups", snapshot_day)
            ),
            contacts=filter_reachable_contacts(contacts).drop("snapshot_date"),
            outlets=build_outlet_dimension(
                warehouse.snapshot("outlets", snapshot_day), terminal_chains
            ),
            stored_contacts=contacts,
        )

    def prepare(self) -> None:
        """Build all three lookups concurrently."""
        builders = lambda: self.by_terminal, lambda: self.by_card, lambda: self.by_group
        run_concurrently(self.groups.sparkSession, *builders)

    def header_lookups(self, *, small: bool) -> list[Lookup]:
        """Return the broadcastable card and terminal lookups if `small`, otherwise the rest."""
        return [
            lookup
            for lookup in (self.by_card, self.by_terminal)
            if lookup.is_small == small
        ]

    @cached_property
    def by_group(self) -> Lookup:
        """Lookup on `group_code` that adds `group_matches`."""
        match_counts = self.groups.groupBy("group_code").agg(
            F.count("*").alias("group_matches")
        )
        return Lookup.of_rows(match_counts, ["group_code"], self.groups.count())

    @cached_property
    def by_card(self) -> Lookup:
        """Lookup on `card_no` that adds the maximum `user` identity and `contact_matches`."""
        identities = self.contacts.select("card_no", user_identity().alias("user"))
        users = identities.groupBy("card_no").agg(
            F.max("user").alias("user"), F.count("*").alias("contact_matches")
        )
        return Lookup.measure(users, ["card_no"], bound=identities)

    @cached_property
    def by_terminal(self) -> Lookup:
        """Lookup on `terminal_id` that adds the distinct `places` and `outlet_matches`."""
        place = F.struct("participant_name", "latitude", "longitude")
        places = (
            self.outlets.where(F.isnotnull("terminal_id"))
            .groupBy("terminal_id")
            .agg(
                F.collect_set(place).alias("places"),
                F.count("*").alias("outlet_matches"),
            )
        )
        return Lookup.store(places, ["terminal_id"])


def prepare_dimensions(
    spark: SparkSession,
    data_dir: str,
    *,
    snapshot_day: date = DEFAULT_RUN_DATE,
    hierarchy_day: date | None = None,
    excluded_terminals: tuple[str, ...] = VIRTUAL_TERMINALS,
    rejects_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the export's group, contact and outlet dimensions and union them into one table.

    Only the given day's snapshots are used, with no fallback to earlier ones. Use `Dimensions.read`
    to get the tables separately. Contacts with a malformed card number are quarantined, or fail the
    job if `strict` is set.
    """
    warehouse = Warehouse(spark, data_dir)
    contacts = warehouse.snapshot("contacts", snapshot_day)
    RejectsWriter(spark, rejects_dir, strict).quarantine_malformed_cards(
        contacts=contacts
    )
    dimensions = Dimensions.read(
        warehouse, snapshot_day, hierarchy_day, excluded_terminals
    )
    tables = {
        "group": dimensions.groups,
        "contact": dimensions.contacts,
        "outlet": dimensions.outlets,
    }
    return union_tables_with_source(tables, "lookup")
