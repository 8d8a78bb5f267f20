"""Group cards that are linked by shared contact details."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.functions.text import ascii_lower, digits_only, strip
from stampbook.operators.components import connected_components
from stampbook.operators.ranking import top_n_per_key
from stampbook.operators.stacking import union_tables
from stampbook.plans.transactions import filter_valid_cards
from stampbook.sources.warehouse import Warehouse


def linked_card_groups(
    spark: SparkSession, data_dir: str, *, placeholder_above: int = 20
) -> DataFrame:
    """Group cards that share an email or mobile number, directly or transitively.

    This finds households and repeat claimants of the sign-up reward. A value shared by more than
    `placeholder_above` cards is treated as a placeholder and ignored. `group_id` is the lowest
    card number in the group.
    """
    warehouse = Warehouse(spark, data_dir)
    cardholders = filter_valid_cards(
        union_tables([warehouse.read("cards"), warehouse.read("contacts")])
    )
    components = connected_components(
        build_shared_contact_edges(cardholders, placeholder_above)
    )
    return (
        cardholders.select("card_no")
        .distinct()
        .join(components.withColumnRenamed("node", "card_no"), "card_no", "left")
        .select(
            "card_no",
            F.coalesce("lowest_node", "card_no").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def build_shared_contact_edges(
    cardholders: DataFrame, placeholder_above: int
) -> DataFrame:
    """Build edges `(a, b)` from the lowest card with a contact value to each other card with it.

    `placeholder_above + 1` cards are enough to identify a placeholder, so its remaining rows are
    not shuffled.
    """
    normalized_values = F.array(
        ascii_lower(strip("email")),
        digits_only("mobile"),
        digits_only("mobile_original"),
    )
    card_contacts = (
        cardholders.select(
            "card_no", F.posexplode(normalized_values).alias("index", "value")
        )
        .where(F.col("value") != "")
        .select("card_no", (F.col("index") == 0).alias("is_email"), "value")
        .distinct()
    )
    contact_window = Window.partitionBy("is_email", "value")
    return (
        top_n_per_key(
            card_contacts, ["is_email", "value"], ["card_no"], placeholder_above + 1
        )
        .select(
            F.min("card_no").over(contact_window).alias("a"),
            F.col("card_no").alias("b"),
            F.count("*").over(contact_window).alias("sharers"),
        )
        .where((F.col("sharers") <= placeholder_above) & (F.col("a") != F.col("b")))
        .drop("sharers")
    )
