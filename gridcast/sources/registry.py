"""The model registry as an append-only event table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.sources.store import read_if_exists

REGISTRY_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("training_period", T.ArrayType(T.StringType())),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("validation_metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("registered_at", T.StringType()),
    T.StructField("artifact_path", T.StringType()),
])


class Registry:
    """Events are appended under ``<path>/events``; state snapshots go to ``<path>/state/<id>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.events_path = os.path.join(path, "events")

    def append(self, events: DataFrame) -> None:
        events.select(*[f.name for f in REGISTRY_SCHEMA.fields]).write.mode("append").parquet(
            self.events_path)

    def events(self) -> DataFrame:
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.events_path)

    def next_seq(self) -> int:
        events = read_if_exists(self.events)
        last = None if events is None else events.agg(F.max("event_seq")).first()[0]
        return 1 if last is None else int(last) + 1

    def store_state(self, state: DataFrame) -> DataFrame:
        path = os.path.join(self.path, "state", uuid.uuid4().hex[:12])
        state.write.parquet(path)
        return self.spark.read.parquet(path)
