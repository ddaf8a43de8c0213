"""Table schemas and column groups.

A *cell* is one retailer, product, year and month. A *series* is one retailer and product over time,
and a *market* is one product and month across retailers. Measures are in units.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
FLOAT = FloatType()
TEXT = StringType()
TIME = TimestampType()
FLAG = BooleanType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *schema_of(**columns)])


MONTH = ["calendar_year", "calendar_month"]
SERIES = ["retailer", "productsku"]
CELL = [*SERIES, *MONTH]
PRODUCT_MONTH = ["productsku", *MONTH]
RETAILER_MONTH = ["retailer", *MONTH]

LEDGER_MEASURES = ["max_allocation", "inventory_requested", "mtd_consumption"]
PRODUCT_ATTRIBUTES = [
    "color",
    "collection",
    "style",
    "season",
    "demographic",
    "fit",
    "material",
]
RETAILER_ATTRIBUTES = ["retailer_name", "retailer_type"]

CELL_KEY = schema_of(
    retailer=LONG, productsku=LONG, calendar_year=INT, calendar_month=INT
)

# The column order of these four schemas also defines the order of the values in a request's rows.
LEDGER = schema_of(
    productsku=LONG,
    calendar_year=INT,
    calendar_month=INT,
    max_allocation=DOUBLE,
    inventory_requested=DOUBLE,
    mtd_consumption=DOUBLE,
    retailer=LONG,
)
FEED = schema_of(
    productsku=LONG,
    calendar_year=INT,
    calendar_month=INT,
    inventory=DOUBLE,
    sales=DOUBLE,
    retailer=LONG,
)
PRODUCT = schema_of(product_id=LONG, **dict.fromkeys(PRODUCT_ATTRIBUTES, TEXT))
RETAILER = schema_of(retail_id=LONG, **dict.fromkeys(RETAILER_ATTRIBUTES, TEXT))

REQUEST = schema_of(request_id=LONG, received_at=TIME, payload=TEXT)
RESPONSE = schema_of(response_id=LONG, received_at=TIME, payload=TEXT)
PREDICTION = StructType(
    [StructField("id", LONG), *CELL_KEY, StructField("prediction", FLOAT)]
)
EVENT = schema_of(
    event_id=LONG,
    event_time=TIME,
    sent_at=TIME,
    retailer=LONG,
    productsku=LONG,
    quantity=DOUBLE,
)
UPDATE = StructType(
    [*schema_of(update_id=LONG, changed_at=TIME, withdrawn=FLAG), *LEDGER]
)
UPLOAD = schema_of(file_id=LONG, view_name=TEXT, content=TEXT)

FEED_NAMES = ["feed1", "feed2", "feed3"]
INPUT_NAMES = ["distributor", "product", "retailer_dim", *FEED_NAMES]

TABLES = {
    "distributor": LEDGER,
    "product": PRODUCT,
    "retailer_dim": RETAILER,
    **dict.fromkeys(FEED_NAMES, FEED),
    "scoring_requests": REQUEST,
    "scoring_responses": RESPONSE,
    "past_predictions": PREDICTION,
    "live_consumption": EVENT,
    "distributor_updates": UPDATE,
    "upload_files": UPLOAD,
}

# Maps declared column names to their aliases in warehouse views and master data files.
WAREHOUSE_NAMES = {
    "product_id": "Product",
    "retail_id": "RetailID",
    "retailer_name": "Retailer",
    "retailer_type": "Type",
    "prediction": "Predictions",
}

LABEL = "mtd_consumption"
NUMERIC_INPUTS = [
    "last_mo_inventory",
    "last_mo_sales",
    "last_mo_sales_avg",
    "mtd_consumption_lag_1",
    "max_allocation",
]
MODEL_INPUTS = [
    "productsku",
    "retailer",
    "retailer_type",
    *MONTH,
    *NUMERIC_INPUTS,
    *PRODUCT_ATTRIBUTES,
]
CATEGORICAL_INPUTS = [name for name in MODEL_INPUTS if name not in NUMERIC_INPUTS]

FEATURES = schema_of(
    productsku=LONG,
    retailer=LONG,
    **dict.fromkeys(RETAILER_ATTRIBUTES, TEXT),
    **dict.fromkeys(MONTH, INT),
    **dict.fromkeys([*NUMERIC_INPUTS, "inventory_requested", LABEL], DOUBLE),
    **dict.fromkeys(PRODUCT_ATTRIBUTES, TEXT),
)
