"""Table readers.

Tables live as Parquet under a data folder, one ``<name>.parquet`` each.  The
raw trip table, the request feed and the audit log have declared schemas so a
drifting file fails loudly instead of changing types under the operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("hvfhs_license_num", T.StringType()),
    T.StructField("dispatching_base_num", T.StringType()),
    T.StructField("originating_base_num", T.StringType()),
    T.StructField("request_datetime", T.TimestampNTZType()),
    T.StructField("on_scene_datetime", T.TimestampNTZType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("trip_miles", T.DoubleType()),
    T.StructField("trip_time", T.LongType()),
    T.StructField("base_passenger_fare", T.DoubleType()),
    T.StructField("tolls", T.DoubleType()),
    T.StructField("bcf", T.DoubleType()),
    T.StructField("sales_tax", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("tips", T.DoubleType()),
    T.StructField("driver_pay", T.DoubleType()),
    T.StructField("shared_request_flag", T.StringType()),
    T.StructField("shared_match_flag", T.StringType()),
    T.StructField("access_a_ride_flag", T.StringType()),
    T.StructField("wav_request_flag", T.StringType()),
    T.StructField("wav_match_flag", T.StringType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("request_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("hvfhs_license_num", T.StringType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("prediction_timestamp", T.TimestampNTZType()),
    T.StructField("zone", T.LongType()),
    T.StructField("prediction_horizon", T.StringType()),
    T.StructField("predicted_demand", T.DoubleType()),
    T.StructField("actual_demand", T.LongType()),
    T.StructField("error", T.DoubleType()),
    T.StructField("absolute_error", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
])

AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with a schema, the file must match it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records under the declared trip schema."""
    return read_table(spark, data_dir, "trip_records", TRIP_SCHEMA)


def read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast audit log under its declared schema."""
    return read_table(spark, data_dir, "prediction_audit", AUDIT_SCHEMA)
