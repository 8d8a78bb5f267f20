"""The declared schemas of the warehouse tables."""

TABLE_SCHEMAS = {
    # Transaction headers. Rows that share a transaction_id are exact duplicates.
    "txn": """
        transaction_id bigint, partition_dt date, card_no string, terminal_id string,
        transaction_date timestamp_ntz, total_txn_value double, std_points_value double,
        bonus_points_value double, merch_ref string, form_of_pmt string, tx_type_code string
    """,
    # Basket line items, which have no primary key.
    "txn_detail": """
        transaction_id bigint, product_code string, group_code string, qty double,
        value string, std_pts string, bonus_pts string
    """,
    # Links each reversal to its purchase, as entered at the point of sale, possibly more than once.
    "reversal_links": "reversal_id bigint, purchase_id bigint, recorded_at timestamp_ntz",
    # Cardholders and mobile app sign-ups. A card may have multiple rows in each table.
    "cards": """
        card_no string, assign_date date, mobile string, mobile_original string,
        first_name string, email string
    """,
    "app_members": "card_id bigint, created_at timestamp_ntz",
    # Snapshot tables, which hold a full copy per snapshot_date.
    "contacts": "card_no string, email string, mobile string, snapshot_date date",
    "participants": """
        participant_id bigint, parent_id bigint, description string, snapshot_date date
    """,
    "terminals": "terminal_id string, participant_id bigint, snapshot_date date",
    "outlets": "outlet_id bigint, latitude double, longitude double, snapshot_date date",
    "product_groups": """
        group_code string, category string, sub_category string, product_type string,
        snapshot_date date
    """,
    # The contents of the inbound object store and the listing of the outbound object store.
    "landing_files": "object_key string, modified_at timestamp_ntz, body binary",
    "export_listing": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
}

SNAPSHOT_TABLES = ("participants", "terminals", "outlets", "product_groups", "contacts")
