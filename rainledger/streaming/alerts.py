"""Streaming jobs that write append-only tables, deduplicated by key.

Spark's streaming ``dropDuplicates`` would send all duplicates of a key to one task and keep every
key in state indefinitely. These jobs instead deduplicate within the micro-batch, before the
shuffle, and look up existing keys in the target table, reading only the months in the batch.
"""

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from rainledger.analyses.corrections import VERSION_COLUMNS, get_latest_deliveries
from rainledger.analyses.readings import DAY_KEY, filter_by_month, with_district_label
from rainledger.functions.weather import is_extreme
from rainledger.models.cases import FEATURES, MAY, PREDICTION, with_features
from rainledger.models.estimators import predict
from rainledger.operators.columns import filter_finite_rows
from rainledger.schemas import build_schema
from rainledger.sinks.keyed import MergeOnReadTable
from rainledger.streaming.job import StreamJob
from rainledger.thresholds import LOW_ET_MM

_MONTH_FIELDS = {"year": IntegerType(), "month": IntegerType()}
ALERTS = build_schema(
    location_id=LongType(),
    obs_date=DateType(),
    district=StringType(),
    delivery_id=LongType(),
    precipitation_sum=DoubleType(),
    wind_gusts=DoubleType(),
    **_MONTH_FIELDS,
)
PREDICTIONS = build_schema(
    delivery_id=LongType(),
    location_id=LongType(),
    obs_date=DateType(),
    predicted_et=DoubleType(),
    below_target=BooleanType(),
    **_MONTH_FIELDS,
)


class ExtremeDayAlerts(StreamJob):
    """Emits one alert per location and day, from the first batch that reports extreme weather."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame):
        super().__init__(spark, folder)
        self.locations = locations
        self.alerts = MergeOnReadTable(spark, f"{folder}/alerts", ALERTS, DAY_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        measure_columns = ("precipitation_sum", "wind_gusts")
        return stream.filter(is_extreme()).select(
            *VERSION_COLUMNS, "location_id", "date_str", *measure_columns
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.insert_new(
            with_district_label(get_latest_deliveries(batch), self.locations)
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(*_MONTH_FIELDS)


class DeliveryScoring(StreamJob):
    """Predicts evapotranspiration once for each delivery in ``month`` with complete features."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Transformer | None,
        month: int = MAY,
        target: float = LOW_ET_MM,
    ):
        super().__init__(spark, folder)
        self.model = model
        self.month = month
        self.target = target
        self.predictions = MergeOnReadTable(
            spark, f"{folder}/predictions", PREDICTIONS, ["delivery_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = filter_by_month(
            filter_finite_rows(with_features(stream), FEATURES), self.month
        )
        return valid_df.select("delivery_id", *DAY_KEY, *_MONTH_FIELDS, *FEATURES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        scored_df = predict(self.model, batch)
        flagged_df = scored_df.withColumn("below_target", col(PREDICTION) < self.target)
        self.predictions.insert_new(flagged_df)

    def result(self) -> DataFrame:
        return self.predictions.read().drop(*_MONTH_FIELDS)
