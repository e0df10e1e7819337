"""A small hand-checked marketplace, made up for the tests.

Customer u1 buys in two states and in two months; o1 arrives on the evening
of its estimate, o2 is late, o3 has no estimate, o4 is canceled, o5 is
shipped without items, o6 is completed without a delivery date; item o9 has
no order; p2 lacks a height and p3 has no English category.
"""

from __future__ import annotations

import csv
import datetime
import decimal
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, IntegerType, TimestampNTZType

from emporium.sources.schemas import RAW_SCHEMAS

GOLDEN_CSV = {
    "customers": """customer_id,customer_unique_id,customer_city,customer_state
c1,u1, Northport ,aa
c2,u1,SOUTHBY,bb
c3,u2,northport,AA
c4,u3,eastham,CC
c5,u2,northport,AA
c6,u4,southby,BB
""",
    "shop_orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2016-12-30 23:59:00,2017-01-05 18:00:00,2017-01-05 00:00:00
o2,c2,DELIVERED,2017-01-02 10:00:00,2017-01-12 09:00:00,2017-01-10 00:00:00
o3,c3,delivered,2017-01-02 12:00:00,2017-01-04 08:00:00,
o4,c4,canceled,2017-01-03 09:00:00,,2017-01-20 00:00:00
o5,c5,shipped,2017-01-04 09:00:00,,2017-01-20 00:00:00
o6,c6,delivered,2017-01-05 09:00:00,,2017-01-20 00:00:00
""",
    "order_items": """order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,100.00,10.00
o1,2,p2,s1,50.00,
o2,1,p1,s2,200.00,20.00
o3,1,p3,s2,30.00,5.00
o4,1,p2,s1,70.00,7.00
o6,1,p2,s2,20.00,2.00
o9,1,p1,s1,999.00,1.00
""",
    "order_payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,voucher,1,60.00
o1,2,credit_card,3,100.00
o2,1,boleto,1,220.00
o3,1,credit_card,2,35.00
o4,1,voucher,1,40.00
o4,2,voucher,1,37.00
o5,1,credit_card,8,15.00
""",
    "order_reviews": """review_id,order_id,review_score,review_answer_timestamp
r1,o1,2,2017-01-06 10:00:00
r2,o1,5,2017-01-07 10:00:00
r3,o2,1,
r4,o3,4,2017-01-05 10:00:00
r5,o4,1,2017-01-21 10:00:00
""",
    "products": """product_id,product_category_name,product_length_cm,product_height_cm,product_width_cm
p1,moveis,10,20,30
p2,livros,5,,2
p3,outros,1,1,1
""",
    "category_translation": """product_category_name,product_category_name_english
moveis,furniture
livros,books
""",
    "sellers": """seller_id,seller_city,seller_state
s1, Westfield, aa 
s2,EASTHAM,cc
""",
}


def _convert(value: str, dtype):
    if value == "":
        return None
    if isinstance(dtype, IntegerType):
        return int(value)
    if isinstance(dtype, DecimalType):
        return decimal.Decimal(value)
    if isinstance(dtype, TimestampNTZType):
        return datetime.datetime.fromisoformat(value)
    if isinstance(dtype, DateType):
        return datetime.date.fromisoformat(value)
    return value


def frame_from_csv(spark: SparkSession, table: str, text: str) -> DataFrame:
    """Rows of one raw table under its declared schema; omitted columns and
    empty fields are NULL."""
    schema = RAW_SCHEMAS[table]
    records = list(csv.DictReader(io.StringIO(text)))
    rows = [
        tuple(_convert(r.get(f.name, "") or "", f.dataType) for f in schema.fields) for r in records
    ]
    return spark.createDataFrame(rows, schema)


def golden_raw(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, DataFrame]:
    texts = {**GOLDEN_CSV, **(overrides or {})}
    return {t: frame_from_csv(spark, t, text) for t, text in texts.items()}
