"""Clickstream constants and schemas for all input datasets."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SESSION_START = "session_start"
SEARCH = "search"
PRODUCT_VIEW = "product_view"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
CHECKOUT_START = "checkout_start"
PURCHASE = "purchase"
SESSION_END = "session_end"

FUNNEL_TYPES = (SESSION_START, PRODUCT_VIEW, ADD_TO_CART, CHECKOUT_START, PURCHASE)

# Partition count for each of the four topics.
TOPIC_PARTITIONS = {"page_views": 3, "cart_events": 2, "purchases": 2, "sessions": 2}

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(18, 2)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one."""
    return StructType([field for schema in schemas for field in schema])


def project_schema(schema: StructType, *names: str) -> StructType:
    """Select the named fields from a schema in the given order, ignoring duplicate names."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


LOCATION = record(city=TEXT, country=TEXT)

ORDER_LINE = record(
    product_id=TEXT, product_name=TEXT, price=MONEY, quantity=INT, subtotal=MONEY
)

# Wide event schema. Fields through ``location`` are common to all types; others are type-specific.
EVENT = record(
    event_id=TEXT,
    ts=TIMESTAMP,
    event_type=TEXT,
    session_id=TEXT,
    user_id=TEXT,
    user_name=TEXT,
    user_segment=TEXT,
    device=TEXT,
    location=LOCATION,
    landing_page=TEXT,
    referrer=TEXT,
    query=TEXT,
    results_count=INT,
    product_id=TEXT,
    product_name=TEXT,
    product_price=MONEY,
    product_category=TEXT,
    product_rating=DOUBLE,
    time_on_page_seconds=INT,
    quantity=INT,
    cart_value=MONEY,
    items_count=INT,
    estimated_tax=MONEY,
    shipping_method=TEXT,
    order_id=TEXT,
    subtotal=MONEY,
    tax=MONEY,
    shipping=MONEY,
    total_amount=MONEY,
    items=ArrayType(ORDER_LINE),
    payment_method=TEXT,
    discount_applied=BOOLEAN,
    reason=TEXT,
    session_duration_seconds=INT,
    pages_viewed=INT,
    items_in_cart=INT,
    abandonment_stage=TEXT,
    order_value=MONEY,
)

# Feed schema: events as received by a consumer, including duplicates and gaps.
DELIVERY = concat_schemas(record(delivery_id=LONG, arrived_at=TIMESTAMP), EVENT)

# History table schema: one flattened row per accepted event, without order lines.
HISTORY = record(
    event_id=TEXT,
    ts=TIMESTAMP,
    event_type=TEXT,
    session_id=TEXT,
    user_id=TEXT,
    user_name=TEXT,
    user_segment=TEXT,
    device=TEXT,
    city=TEXT,
    country=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    product_price=MONEY,
    product_category=TEXT,
    order_id=TEXT,
    total_amount=MONEY,
    payment_method=TEXT,
    session_duration_seconds=INT,
    exit_reason=TEXT,
    ingestion_timestamp=TIMESTAMP,
)

MESSAGE = record(
    topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    broker_ts=TIMESTAMP,
    msg_key=BYTES,
    msg_value=BYTES,
)

LINE = record(line_id=LONG, file_name=TEXT, line=TEXT)

USER = record(
    user_id=TEXT,
    name=TEXT,
    email=TEXT,
    city=TEXT,
    country=TEXT,
    device=TEXT,
    user_segment=TEXT,
    join_date=DATE,
)

PRODUCT = record(
    product_id=TEXT, name=TEXT, category=TEXT, price=MONEY, rating=DOUBLE, stock=INT
)

METRIC_WRITE = record(
    write_id=LONG,
    metric_time=TIMESTAMP,
    metric_key=TEXT,
    metric_value=TEXT,
    ttl_seconds=INT,
)

# Prefix for all metric keys read by the dashboard.
METRIC_PREFIX = "realtime:"
