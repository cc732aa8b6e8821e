"""Column names shared across jobs."""

# Identifies the buyer, who can have many customer records, each with its own ``customer_id``.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
MONTH = "order_year_month"
STATE = "customer_state"
CITY = "customer_city"
SEGMENT = "RFM_segment"
# Row position in the source export. Sorts by file, then by position within the file.
SOURCE_POSITION = "source_position"
ZIP_PREFIX = "geolocation_zip_code_prefix"
