"""Declared schemas of the raw exports.

Timestamps, amounts and zip codes arrive dirty, so they are read as strings and parsed by the jobs.
"""

from collections.abc import Mapping

# Order lifecycle timestamps: purchase, approval, carrier handoff, delivery and estimated delivery.
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# The order columns needed to attribute a sale to a customer and a purchase time.
SALE_FIELDS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")

_ORDER = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    **dict.fromkeys(ORDER_TIME_COLUMNS, "string"),
}

EXPORT_COLUMNS = {
    "shop_orders": _ORDER,
    "order_updates": {"update_id": "bigint", "changed_at": "timestamp_ntz", **_ORDER},
    "shop_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "string",
        "freight_value": "string",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_photos_qty": "int",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Columns that the five reporting tables do not use, so an export may omit them.
OPTIONAL_COLUMNS = frozenset(
    (
        *ORDER_TIME_COLUMNS[1:],
        "seller_id",
        "shipping_limit_date",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "geolocation_city",
        "geolocation_state",
        *EXPORT_COLUMNS["products"],
        *EXPORT_COLUMNS["category_translation"],
    )
)

# Inputs of the batch job. It cannot run without the required exports.
REQUIRED_EXPORTS = (
    "shop_orders",
    "shop_customers",
    "order_items",
    "order_payments",
    "geolocation",
)
OPTIONAL_EXPORTS = ("products", "category_translation")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
