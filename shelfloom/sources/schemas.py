"""Schema definitions for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_column(schema: StructType, name: str, data_type: DataType) -> StructType:
    """Return a copy of the schema with a column appended."""
    return StructType([*schema.fields, StructField(name, data_type)])


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all of type string."""
    return _columns(**dict.fromkeys(schema.names, STRING))


_PRODUCT_FIELDS = {
    "asin": STRING,
    "title": STRING,
    "price": DOUBLE,
    "categories": ArrayType(ArrayType(STRING)),
    "salesrank": MapType(STRING, IntegerType()),
    "related": MapType(STRING, ArrayType(STRING)),
}

PRODUCTS_SCHEMA = _columns(**_PRODUCT_FIELDS)
PRODUCT_EXPORT_SCHEMA = _columns(**_PRODUCT_FIELDS, brand=STRING, description=STRING)
PRODUCT_UPDATES_SCHEMA = _columns(
    update_id=BIGINT,
    change_type=STRING,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    **_PRODUCT_FIELDS,
)
PROCESSED_PRODUCTS_SCHEMA = _columns(asin=STRING, title=STRING, category=STRING)
REVIEWS_SCHEMA = _columns(
    review_id=BIGINT,
    reviewer_id=STRING,
    asin=STRING,
    overall=DOUBLE,
    summary=STRING,
    review_text=STRING,
    review_time=TIMESTAMP,
    received_at=TIMESTAMP,
)
DELIVERED_REVIEWS_SCHEMA = _columns(
    review_id=BIGINT,
    reviewer_id=STRING,
    asin=STRING,
    overall=DOUBLE,
    summary=STRING,
    unix_review_time=BIGINT,
)
FILE_LINES_SCHEMA = _columns(line_id=BIGINT, file_name=STRING, raw_line=STRING)
EXAMPLES_SCHEMA = _columns(
    example_id=BIGINT, features=ArrayType(DOUBLE), overall=DOUBLE
)
WORD_VECTORS_SCHEMA = _columns(word=STRING, vector=ArrayType(FloatType()))

TABLE_SCHEMAS = {
    "products": PRODUCTS_SCHEMA,
    "products_csv": to_string_schema(PRODUCT_EXPORT_SCHEMA),
    "product_updates": PRODUCT_UPDATES_SCHEMA,
    "products_processed": PROCESSED_PRODUCTS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "review_lines": FILE_LINES_SCHEMA,
    "rating_train": EXAMPLES_SCHEMA,
    "rating_test": EXAMPLES_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
}
