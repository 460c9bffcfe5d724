"""Explicit schemas for all inputs and outputs. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
DATE = DateType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def document_key(column: str) -> str:
    """Return a column's field name in JSON documents and search indexes, where `request_time` is `timestamp`."""
    return "timestamp" if column == "request_time" else column


REQUEST = schema(
    ip_address=STRING,
    request_time=TIMESTAMP,
    http_method=STRING,
    endpoint=STRING,
    protocol=STRING,
    status_code=INT,
    response_size_bytes=INT,
    referer=STRING,
    user_agent=STRING,
)
ALERT = schema(
    attack_time=TIMESTAMP, ip_address=STRING, request_count=LONG, alert_type=STRING
)
MESSAGE_ID = schema(partition_id=LONG, msg_offset=LONG)
MESSAGE = schema(MESSAGE_ID, broker_time=TIMESTAMP, payload=BinaryType())
DELIVERED_REQUEST = schema(MESSAGE_ID, REQUEST, broker_time=TIMESTAMP)
ARCHIVED_LINE = schema(line_id=LONG, file_name=STRING, line_no=LONG, line=STRING)
STORED_REQUEST = schema(schema(record_id=LONG), REQUEST)
STORED_ALERT = schema(schema(alert_id=LONG), ALERT)
DOCUMENT = schema(document_id=LONG, body=STRING)
ADDRESS_REVIEW = schema(
    review_id=LONG, ip_address=STRING, reviewed_at=TIMESTAMP, abusive=INT
)
NETWORK_BLOCK = schema(
    block_id=LONG, cidr=STRING, network_name=STRING, network_kind=STRING
)
SOURCE_RECORD = schema(
    ip=STRING, time=STRING, method=STRING, target=STRING, status=STRING
)
