"""Persistence for a fitted model and the metadata used in reports."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from rainledger.filesystem import Folder, require_input
from rainledger.models.estimators import save_model
from rainledger.session import create_small_df
from rainledger.sinks.partitioned import read_parquet_or_empty

_MODEL_SCORE_SCHEMA = "name string, r2 double"


@dataclass(frozen=True)
class RatedModel:
    """A model with its name and validation R². All three are None if no model could be trained."""

    model: PipelineModel | None
    name: str | None
    r2: float | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model for ``PipelineModel.load``, with metadata in a ``rating`` subdirectory."""
        if self.model is not None:
            save_model(self.model, path)
            create_small_df(
                spark, [(self.name, self.r2)], _MODEL_SCORE_SCHEMA
            ).write.parquet(f"{path}/rating")

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Return whether a :meth:`save` to ``path`` has completed."""
        return Folder(spark, f"{path}/rating").is_marked("_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatedModel":
        """Load any saved pipeline. Without metadata, its name defaults to the directory name."""
        require_input(spark, path)
        metadata = read_parquet_or_empty(
            spark, f"{path}/rating", _MODEL_SCORE_SCHEMA
        ).first()
        return cls(
            PipelineModel.load(path),
            *(metadata or (path.rstrip("/").split("/")[-1], None)),
        )

    def stored_copy(self, spark: SparkSession, path: str) -> "RatedModel":
        self.save(spark, path)
        return self if self.model is None else self.load(spark, path)
