"""Schemas of the input records."""

from collections.abc import Mapping

Columns = Mapping[str, str]

OPTION_FIELDS = ("option_label", "option_id", "value_label", "value_id")

# Page event schema. Field names and order match the payloads sent by the shop's sites.
EVENT_COLUMNS: Columns = {
    "id": "STRING",
    "time_stamp": "STRING",
    "ip": "STRING",
    "user_agent": "STRING",
    "resolution": "STRING",
    "device_id": "STRING",
    "api_version": "STRING",
    "store_id": "BIGINT",
    "local_time": "STRING",
    "show_recommendation": "STRING",
    "current_url": "STRING",
    "referrer_url": "STRING",
    "email_address": "STRING",
    "collection": "STRING",
    "product_id": "STRING",
    "option": f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in OPTION_FIELDS)}>>",
}
EVENT_FIELDS = tuple(EVENT_COLUMNS)

# Message schema of the event topic. Partition and offset uniquely identify a message.
MESSAGE_COLUMNS: Columns = {
    "partition_no": "BIGINT",
    "offset_no": "BIGINT",
    "received_at": "TIMESTAMP_LTZ",
    "payload": "BINARY",
}
REPAIR_COLUMNS = {
    "mend_no": "BIGINT",
    "partition_no": "BIGINT",
    "offset_no": "BIGINT",
    "payload": "BINARY",
}
MESSAGE_KEY = ("partition_no", "offset_no")

# Event ``collection`` values for the steps of the purchase funnel.
PRODUCT_PAGE = "view_product_detail"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
