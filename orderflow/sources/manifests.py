"""Declared field manifests of the change topics: field name and the declared type name.

A manifest is what a producer declares for its records; ``conform_to_manifest`` casts a landed
table to it. Type names follow the registry's primitive and logical type names. The header
manifest also declares the record's event-type field, which the landed table does not carry.
"""

ORDER_HEADER_MANIFEST = (
    ("branch_id", "int"),
    ("order_id", "long"),
    ("customer_no", "long"),
    ("type_code", "int"),
    ("record_status", "int"),
    ("order_date_packed", "int"),
    ("ship_method", "string"),
    ("po_number", "string"),
    ("change_op", "string"),
    ("journal_seq", "long"),
    ("event_type", "string"),
    ("kafka_partition", "int"),
    ("kafka_offset", "long"),
    ("received_at", "timestamp-micros"),
)
