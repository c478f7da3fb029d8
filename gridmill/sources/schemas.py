"""Declared schemas of the tables the jobs read.

Reading with a declared schema skips inference and fixes the column types a job
relies on, whatever the files happen to contain.

Event times are stored without a zone and declared as ``timestamp_ntz``: they
stay wall-clock values whatever the session time zone, so calendar days and
orderings never shift.  Reports that present them as ``timestamp`` cast at the
end, in the session time zone.
"""

from pyspark.sql import types as T

SHOPPERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("favorite_website", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("published_on", T.DateType()),
    T.StructField("url", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("purchased_at", T.TimestampNTZType()),
])

NAME_COMMENTS = T.StructType([
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("comment", T.StringType()),
])

# The 20-column tweet export, in file order.
TWEETS = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("golden", T.BooleanType()),
    T.StructField("unit_state", T.StringType()),
    T.StructField("trusted_judgements", T.IntegerType()),
    T.StructField("last_judgement_at", T.StringType()),
    T.StructField("airline_sentiment", T.StringType()),
    T.StructField("airline_sentiment_confidence", T.DoubleType()),
    T.StructField("negative_reason", T.StringType()),
    T.StructField("negative_reason_confidence", T.DoubleType()),
    T.StructField("airline", T.StringType()),
    T.StructField("airline_sentiment_gold", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("negative_reason_gold", T.StringType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("tweet_coordinates", T.StringType()),
    T.StructField("tweet_created", T.StringType()),
    T.StructField("tweet_id", T.StringType()),
    T.StructField("tweet_location", T.StringType()),
    T.StructField("user_timezone", T.StringType()),
])

STOCK_TICKS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.FloatType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The two columns a tick file stream declares.
TICK_FILE = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("value", T.FloatType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

HOUSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("sqft", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("vacant_by", T.StringType()),
])

# A typed house listing: the vacancy date parsed to a calendar date.
LISTING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("sqft", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("vacant_by", T.DateType()),
])

PARKS_NESTED = T.StructType([
    T.StructField("datasetid", T.StringType()),
    T.StructField("recordid", T.StringType()),
    T.StructField("record_timestamp", T.StringType()),
    T.StructField("fields", T.StructType([
        T.StructField("objectid", T.LongType()),
        T.StructField("park_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("playground", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("acres", T.DoubleType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])

PARKS_FLAT_COLUMNS = [
    "objectid", "asset_name", "site_name", "child_of", "address", "type", "use_",
    "description", "sq_feet", "acreage", "zipcode", "allias", "chronology", "notes",
    "date_edited", "edited_by", "occupant", "tenant", "label",
]
PARKS_FLAT = T.StructType([T.StructField(c, T.StringType()) for c in PARKS_FLAT_COLUMNS])

# The nine columns both park registers are harmonised to.
PARK = T.StructType([
    T.StructField("park_id", T.StringType()),
    T.StructField("park_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("has_playground", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("land_in_acres", T.DoubleType()),
    T.StructField("geoX", T.DoubleType()),
    T.StructField("geoY", T.DoubleType()),
])

WHOLESALE_ACCOUNTS = T.StructType([
    T.StructField("channel", T.IntegerType()),
    T.StructField("region", T.IntegerType()),
    T.StructField("fresh", T.LongType()),
    T.StructField("milk", T.LongType()),
    T.StructField("grocery", T.LongType()),
    T.StructField("frozen", T.LongType()),
    T.StructField("detergents_paper", T.LongType()),
    T.StructField("delicassen", T.LongType()),
])

CARS = T.StructType([
    T.StructField("mpg", T.DoubleType()),
    T.StructField("cylinders", T.IntegerType()),
    T.StructField("displacement", T.DoubleType()),
    T.StructField("horsepower", T.DoubleType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("origin", T.IntegerType()),
    T.StructField("car_name", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

CONVERSATIONS = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

BY_NAME = {
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
    "name_comments": NAME_COMMENTS,
    "tweets": TWEETS,
    "stock_ticks": STOCK_TICKS,
    "topic_records": TOPIC_RECORDS,
    "houses": HOUSES,
    "parks_nested": PARKS_NESTED,
    "parks_flat": PARKS_FLAT,
    "wholesale_accounts": WHOLESALE_ACCOUNTS,
    "cars": CARS,
    "documents": DOCUMENTS,
    "conversations": CONVERSATIONS,
    "embeddings": EMBEDDINGS,
    "lineitem": LINEITEM,
}
