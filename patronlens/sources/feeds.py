"""Schemas, cleaning rules and freshness thresholds for the seven raw feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from patronlens.functions.expressions import Value, literal
from patronlens.functions.text import lower_case, title_case, trimmed, upper_case

TEXT = "string"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A raw column. Staging drops records whose latest version is missing a required field."""

    name: str
    type: str = TEXT
    clean: Callable[[str], str] | None = lower_case
    default: Value = None
    required: bool = False

    def staged(self, raw_value: str) -> str:
        """Return the SQL expression that converts a raw value to its staged form."""
        if self.default is not None:
            return (
                f"coalesce({raw_value}, CAST({literal(self.default)} AS {self.type}))"
            )
        return self.clean(raw_value) if self.type == TEXT and self.clean else raw_value


LINEAGE_FIELDS = (Field("_source_file", clean=None), Field("_loaded_at", TIMESTAMP))


@dataclass(frozen=True)
class Feed:
    """An append-only source feed whose first column is the record key."""

    name: str
    delivered: tuple[Field, ...]
    file_format: str = "csv"
    warn_after_hours: int = 25
    error_after_hours: int = 49

    @property
    def table(self) -> str:
        return f"raw_{self.name}"

    @property
    def key(self) -> str:
        return self.delivered[0].name

    @property
    def fields(self) -> dict[str, Field]:
        """All columns of the raw table, in order: source columns, then lineage columns."""
        return {field.name: field for field in (*self.delivered, *LINEAGE_FIELDS)}

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.delivered if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {field.type}" for name, field in self.fields.items())


CUSTOMERS = Feed(
    "customers",
    (
        Field("customer_id"),
        Field("first_name", clean=title_case),
        Field("last_name", clean=title_case),
        Field("email", required=True),
        Field("phone", clean=trimmed),
        Field("date_of_birth", "date"),
        Field("gender"),
        Field("signup_date", "date"),
        Field("acquisition_channel"),
        Field("region", clean=upper_case),
        Field("city", clean=title_case),
        Field("state", clean=upper_case),
        Field("postal_code", clean=trimmed),
        Field("country", clean=upper_case),
        Field("loyalty_tier"),
        Field("is_active", "boolean", default=True),
    ),
)

ORDERS = Feed(
    "orders",
    (
        Field("order_id"),
        Field("customer_id", required=True),
        Field("order_date", TIMESTAMP),
        Field("order_status"),
        Field("total_amount", "decimal(12,2)", default=0),
        Field("discount_amount", "decimal(12,2)", default=0),
        Field("tax_amount", "decimal(12,2)", default=0),
        Field("shipping_amount", "decimal(12,2)", default=0),
        Field("payment_method"),
        Field("channel"),
        Field("promo_code", clean=trimmed),
        Field("shipping_address_city", clean=title_case),
        Field("shipping_address_state", clean=upper_case),
        Field("shipping_address_country", clean=upper_case),
    ),
)

ORDER_ITEMS = Feed(
    "order_items",
    (
        Field("order_item_id"),
        Field("order_id", required=True),
        Field("product_id", required=True),
        Field("quantity", "int", default=0),
        Field("unit_price", "decimal(10,2)", default=0),
        Field("discount_amount", "decimal(10,2)", default=0),
        Field("line_total", "decimal(12,2)", default=0),
        Field("category"),
    ),
)

TRANSACTIONS = Feed(
    "transactions",
    (
        Field("transaction_id"),
        Field("order_id"),
        Field("customer_id", required=True),
        Field("transaction_date", TIMESTAMP),
        Field("amount", "decimal(12,2)", default=0),
        Field("currency", clean=upper_case),
        Field("payment_method"),
        Field("card_bin", clean=trimmed),
        Field("payment_status"),
        Field("failure_reason", clean=trimmed),
        Field("device_id"),
        Field("device_type"),
        Field("ip_address", clean=trimmed),
        Field("geo_country", clean=upper_case),
        Field("geo_city", clean=title_case),
        Field("merchant_category"),
        Field("is_international", "boolean", default=False),
    ),
    warn_after_hours=2,
    error_after_hours=6,
)

CLICKSTREAM = Feed(
    "clickstream",
    (
        Field("event_id"),
        Field("session_id"),
        Field("customer_id"),
        Field("anonymous_id"),
        Field("event_timestamp", TIMESTAMP, required=True),
        Field("event_type"),
        Field("page_url", clean=trimmed),
        Field("product_id"),
        Field("category"),
        Field("search_term"),
        Field("device_type"),
        Field("channel"),
        Field("referrer", clean=trimmed),
        Field("dwell_time_seconds", "int", default=0),
    ),
    file_format="json",
    warn_after_hours=2,
    error_after_hours=6,
)

CAMPAIGNS = Feed(
    "campaigns",
    (
        Field("campaign_response_id"),
        Field("customer_id", required=True),
        Field("campaign_id"),
        Field("campaign_name", clean=trimmed),
        Field("campaign_type"),
        Field("sent_at", TIMESTAMP, required=True),
        Field("opened_at", TIMESTAMP),
        Field("clicked_at", TIMESTAMP),
        Field("converted_at", TIMESTAMP),
        Field("unsubscribed_at", TIMESTAMP),
        Field("conversion_amount", "decimal(12,2)", default=0),
    ),
)

PRODUCTS = Feed(
    "products",
    (
        Field("product_id"),
        Field("product_name", clean=title_case, required=True),
        Field("category"),
        Field("subcategory"),
        Field("brand", clean=title_case),
        Field("base_price", "decimal(10,2)", default=0),
        Field("cost_price", "decimal(10,2)", default=0),
        Field("price_band"),
        Field("is_active", "boolean", default=True),
        Field("created_at", TIMESTAMP),
    ),
)

FEEDS = (CUSTOMERS, ORDERS, ORDER_ITEMS, TRANSACTIONS, CLICKSTREAM, CAMPAIGNS, PRODUCTS)
