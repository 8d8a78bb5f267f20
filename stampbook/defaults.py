"""Default loyalty-programme settings for jobs."""

from datetime import date

# The load date that a job processes when none is specified.
DEFAULT_RUN_DATE = date(2024, 10, 5)

# Start date of the outbound feeds.
EXPORT_START_DATE = date(2024, 7, 2)

# Transaction type codes that issue points.
SHOP_PURCHASE_CODE = "0"
ONLINE_PURCHASE_CODE = "4"
PURCHASE_CODES = (SHOP_PURCHASE_CODE, ONLINE_PURCHASE_CODE)

# Transaction type codes for point redemptions and purchase reversals.
REDEMPTION_CODE = "1"
REVERSAL_CODE = "2"

# Terminals that are not located in any outlet: VIRT01 to VIRT10.
VIRTUAL_TERMINALS = tuple(f"VIRT{number:02d}" for number in range(1, 11))

# Shared cards used at the point of sale for walk-in customers.
HOUSE_CARDS = (9910000000000001,)
