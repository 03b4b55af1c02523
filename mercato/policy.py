"""Business constants of the store, gathered in one value.

Every operator that applies a business rule takes a ``Policy``; the defaults
are the store's own numbers, so a deployment with other rules passes its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Order statuses in the display order used by dashboards and reports.
ORDER_STATUSES = ("Processing", "Shipped", "Delivered", "Cancelled", "Returned")
# Payment types and statuses allowed by the store schema.
PAYMENT_TYPES = ("Online", "Cash On Delivery")
PAYMENT_STATUSES = ("Paid", "Pending", "Failed", "Cancelled", "Refunded")
# Account roles and return-request statuses allowed by the store schema.
ROLES = ("User", "Admin")
RETURN_STATUSES = ("Pending", "Approved", "Rejected")


@dataclass(frozen=True)
class Policy:
    """Store rules with their default values."""

    tax_rate: Decimal = Decimal("0.05")
    free_shipping_above: Decimal = Decimal("5000")
    shipping_fee: Decimal = Decimal("100")
    return_window_days: int = 7
    in_stock_above: int = 5
    top_rated_minimum: Decimal = Decimal("4.50")
    shelf_size: int = 8
    new_arrival_days: int = 30
    default_country: str = "Bangladesh"
    cod_method: str = "COD"
    # Phone numbers accepted on sign-up and profile edits: '01', a digit 3-9, eight digits.
    phone_pattern: str = r"^01[3-9][0-9]{8}$"
    # Newsletter addresses: non-space non-@ characters, '@', the same, '.', the same.
    email_pattern: str = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
    keyword_candidates: int = 100
    newest_fallback: int = 50
    top_sellers: int = 5
    range_top_products: int = 10
    page_size: int = 10
    # Compare discount and price as text, as a store that reads money as strings would.
    text_price_compare: bool = False
    paid_statuses: tuple = field(default=("Paid",))
    review_gate_statuses: tuple = field(default=("Paid", "Completed"))


DEFAULT_POLICY = Policy()
