"""Schemas for the input tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_ARRAY = ArrayType(TIMESTAMP)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class OrderField(NamedTuple):
    """A column of the order table. ``title`` is its header name in CSV exports."""

    name: str
    data_type: DataType
    title: str


# Fields of the order table, in column order.
ORDER_FIELDS = (
    OrderField("order_item_id", BIGINT, "Order Item Id"),
    OrderField("payment_type", STRING, "Type"),
    OrderField("days_real", INT, "Days for shipping (real)"),
    OrderField("days_scheduled", INT, "Days for shipment (scheduled)"),
    OrderField("benefit_per_order", DOUBLE, "Benefit per order"),
    OrderField("sales_per_customer", DOUBLE, "Sales per customer"),
    OrderField("delivery_status", STRING, "Delivery Status"),
    OrderField("late_delivery_risk", INT, "Late_delivery_risk"),
    OrderField("category_id", INT, "Category Id"),
    OrderField("category_name", STRING, "Category Name"),
    OrderField("customer_city", STRING, "Customer City"),
    OrderField("customer_country", STRING, "Customer Country"),
    OrderField("customer_email", STRING, "Customer Email"),
    OrderField("customer_fname", STRING, "Customer Fname"),
    OrderField("customer_id", BIGINT, "Customer Id"),
    OrderField("customer_lname", STRING, "Customer Lname"),
    OrderField("customer_password", STRING, "Customer Password"),
    OrderField("customer_segment", STRING, "Customer Segment"),
    OrderField("customer_state", STRING, "Customer State"),
    OrderField("customer_street", STRING, "Customer Street"),
    OrderField("customer_zipcode", INT, "Customer Zipcode"),
    OrderField("department_id", INT, "Department Id"),
    OrderField("department_name", STRING, "Department Name"),
    OrderField("latitude", DOUBLE, "Latitude"),
    OrderField("longitude", DOUBLE, "Longitude"),
    OrderField("market", STRING, "Market"),
    OrderField("order_city", STRING, "Order City"),
    OrderField("order_country", STRING, "Order Country"),
    OrderField("order_customer_id", BIGINT, "Order Customer Id"),
    OrderField("order_date", STRING, "order date (DateOrders)"),
    OrderField("order_id", BIGINT, "Order Id"),
    OrderField("cardprod_id", BIGINT, "Order Item Cardprod Id"),
    OrderField("discount", DOUBLE, "Order Item Discount"),
    OrderField("discount_rate", DOUBLE, "Order Item Discount Rate"),
    OrderField("item_product_price", DOUBLE, "Order Item Product Price"),
    OrderField("profit_ratio", DOUBLE, "Order Item Profit Ratio"),
    OrderField("quantity", INT, "Order Item Quantity"),
    OrderField("sales", DOUBLE, "Sales"),
    OrderField("item_total", DOUBLE, "Order Item Total"),
    OrderField("profit_per_order", DOUBLE, "Order Profit Per Order"),
    OrderField("order_region", STRING, "Order Region"),
    OrderField("order_state", STRING, "Order State"),
    OrderField("order_status", STRING, "Order Status"),
    OrderField("order_zipcode", INT, "Order Zipcode"),
    OrderField("product_card_id", BIGINT, "Product Card Id"),
    OrderField("product_category_id", INT, "Product Category Id"),
    OrderField("product_description", STRING, "Product Description"),
    OrderField("product_image", STRING, "Product Image"),
    OrderField("product_name", STRING, "Product Name"),
    OrderField("product_price", DOUBLE, "Product Price"),
    OrderField("product_status", INT, "Product Status"),
    OrderField("shipping_date", STRING, "shipping date (DateOrders)"),
    OrderField("shipping_mode", STRING, "Shipping Mode"),
)

# Numeric order columns checked for redundancy using pairwise correlation.
CORRELATION_COLUMNS = (
    "days_real",
    "days_scheduled",
    "benefit_per_order",
    "sales_per_customer",
    "discount",
    "discount_rate",
    "profit_ratio",
    "quantity",
    "sales",
    "product_price",
    "latitude",
    "longitude",
)

# Numeric order columns included in the distribution and outlier reports.
DISTRIBUTION_COLUMNS = (
    "days_scheduled",
    "benefit_per_order",
    "discount_rate",
    "profit_ratio",
    "quantity",
    "sales",
    "product_price",
)

ORDER_ITEMS = build_schema(**{name: data_type for name, data_type, _ in ORDER_FIELDS})
ORDER_CSV_LINES = build_schema(
    line_id=BIGINT, file_name=STRING, delivered_at=TIMESTAMP, line_text=STRING
)
GEOCODE_RESPONSES = build_schema(
    response_id=BIGINT,
    location_str=STRING,
    requested_at=TIMESTAMP,
    http_status=INT,
    response_body=STRING,
)
ORDER_EVENT_LINES = build_schema(
    line_id=BIGINT, received_at=TIMESTAMP, line_text=STRING
)
SCORING_REQUESTS = build_schema(
    request_id=BIGINT,
    days_scheduled=INT,
    category_id=INT,
    quantity=INT,
    distance_km=DOUBLE,
    shipping_mode=STRING,
)
TREE_NODE = build_schema(
    node_no=INT,
    feature_index=INT,
    threshold=DOUBLE,
    left_no=INT,
    right_no=INT,
    on_time_count=BIGINT,
    late_count=BIGINT,
)
FOREST_TREES = build_schema(tree_id=BIGINT, nodes=ArrayType(TREE_NODE))
PREDICTION_LOG = build_schema(
    event_time=TIMESTAMP,
    quantity=INT,
    distance_km=DOUBLE,
    shipping_mode=STRING,
    late_risk_prediction=INT,
)

# Maps prediction columns to their names in tables produced by external systems.
PREDICTION_HEADERS = {
    "event_time": "timestamp",
    "quantity": "Order Item Quantity",
    "distance_km": "distance",
    "shipping_mode": "Shipping Mode",
}

STATS_LOG = build_schema(
    doc_id=STRING,
    shipping_mode=STRING,
    avg_risk=DOUBLE,
    avg_distance=DOUBLE,
    order_count=BIGINT,
    batch_time=TIMESTAMP,
)

TABLE_SCHEMAS = {
    "order_items": ORDER_ITEMS,
    "order_csv_lines": ORDER_CSV_LINES,
    "geocode_responses": GEOCODE_RESPONSES,
    "order_event_lines": ORDER_EVENT_LINES,
    "scoring_requests": SCORING_REQUESTS,
    "forest_trees": FOREST_TREES,
    "prediction_log": PREDICTION_LOG,
    "stats_log": STATS_LOG,
}
