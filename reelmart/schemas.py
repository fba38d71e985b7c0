"""Explicit schemas for the feeds and warehouse tables. No job uses schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge `base_schemas` and `columns` in order. A repeated name overrides the type in place."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RAW_REVIEWS = struct(cid=STRING, id_review=STRING, review_str=STRING)
RAW_LOGS = struct(id_review=STRING, log=STRING)
RAW_PURCHASES = struct(
    invoice_number=STRING,
    stock_code=STRING,
    detail=STRING,
    quantity=INT,
    invoice_date=TIMESTAMP,
    unit_price=DOUBLE,
    customer_id=DOUBLE,
    country=STRING,
)

# Landed schemas add `landed_at`, the time a row was ingested into the raw layer.
LANDED_REVIEWS = struct(RAW_REVIEWS, landed_at=TIMESTAMP)
LANDED_LOGS = struct(RAW_LOGS, landed_at=TIMESTAMP)
LANDED_PURCHASES = struct(RAW_PURCHASES, landed_at=TIMESTAMP)

FILE_ID = struct(file_id=BIGINT)
DELIVERED_FILES = struct(FILE_ID, feed=STRING, csv_text=STRING)
REVIEW_LABELS = struct(id_review=STRING, liked=INT)
STOP_WORDS = struct(word=STRING)

STAGED_REVIEWS = struct(cid=STRING, id_review=STRING, positive_review=INT)
LOG_FIELDS = struct(
    log_date=DATE,
    device=STRING,
    os=STRING,
    location=STRING,
    ip=STRING,
    phone_number=STRING,
)
STAGED_LOGS = struct(struct(id_review=STRING), LOG_FIELDS)
TYPED_PURCHASES = struct(RAW_PURCHASES, unit_price=FLOAT, customer_id=STRING)
EXPORTED_PURCHASES = struct(customer_id=STRING, quantity=BIGINT, unit_price=DOUBLE)

FACT_MEMBERS = struct(log_date=DATE, device=STRING, location=STRING, os=STRING)
FACT_KEYS = struct(
    id_dim_date=BIGINT, id_dim_device=BIGINT, id_dim_location=BIGINT, id_dim_os=BIGINT
)
FACT_MEASURES = struct(amount_spent=DOUBLE, review_score=BIGINT, review_count=BIGINT)
FACTS = struct(FACT_KEYS, FACT_MEASURES)
FACTS_BY_MEMBER = struct(FACT_MEMBERS, FACT_MEASURES)
