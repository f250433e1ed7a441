"""Score a stream of requests with a saved model."""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import materialize
from foldwise.sources.tables import SCHEMAS
from foldwise.streaming.jobs import KeyedTable, StreamJob

RECENCY_COLUMNS = ("sent_at", "request_id")


@dataclass
class BookingScorer(StreamJob):
    """Scores each booking's latest request and quarantines requests without a booking ID.

    The predictions table keeps the latest request per booking, so late and duplicate requests need
    no streaming state.
    """

    model: Transformer
    request_schema: str = SCHEMAS["passenger_requests"]

    OUTPUT_MODE = "append"

    @property
    def predictions(self) -> KeyedTable:
        schema = (
            "booking_id bigint, sent_at timestamp_ntz, request_id bigint, score double"
        )
        return KeyedTable(
            f"{self.folder}/predictions", schema, ["booking_id"], newest=RECENCY_COLUMNS
        )

    @property
    def set_aside(self) -> KeyedTable:
        return KeyedTable(
            f"{self.folder}/set_aside", self.request_schema, ["request_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        missing_booking_df = batch_df.filter("booking_id IS NULL").dropDuplicates(
            ["request_id"]
        )
        self.set_aside.upsert(missing_booking_df, batch_id)
        latest_df = (
            batch_df.filter("booking_id IS NOT NULL")
            .groupBy("booking_id")
            .agg(F.max_by(F.struct("*"), F.struct(*RECENCY_COLUMNS)).alias("request"))
            .select("request.*")
        )
        scored_df = self.model.transform(materialize(latest_df))
        self.predictions.upsert(
            scored_df.select("booking_id", *RECENCY_COLUMNS, "score"), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.predictions.read(spark)
