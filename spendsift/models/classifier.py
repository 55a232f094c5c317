"""A pipeline that combines a preprocessor and a model to predict class names for transactions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from spendsift.features.preprocessor import Preprocessor
from spendsift.linalg.frames import to_list_array
from spendsift.linalg.sharded import LabelledVectors
from spendsift.linalg.sparse import SparseRows
from spendsift.models.families import ModelFamily, Model, Settings, get_model_family
from spendsift.schemas import DEFAULT_SEED
from spendsift.sources.filesystem import is_complete, mark_complete, mark_incomplete
from spendsift.sources.model_store import load_state, save_state
from spendsift.tasks import broadcast
from spendsift.workspace import run_concurrently


@dataclass(frozen=True)
class Classifier:
    """One or more candidate models from a single model family, trained on the same features."""

    preprocessor: Preprocessor
    candidates: Sequence[Settings]
    model: Model

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        *candidates: Settings,
        preprocessor: Preprocessor | None = None,
        seed: int = DEFAULT_SEED,
    ) -> Classifier:
        """Train on cleaned transactions, also fitting a preprocessor on them if none is provided."""
        preprocessor = preprocessor or Preprocessor.fit_for_training(train_df)
        vectors = preprocessor.labelled_vectors(train_df)
        return cls.fit_vectors(
            vectors, preprocessor.labels.code_sizes, preprocessor, candidates, seed
        )

    @classmethod
    def fit_vectors(
        cls,
        vectors: DataFrame,
        class_sizes: Mapping[int, int],
        preprocessor: Preprocessor,
        candidates: Sequence[Settings],
        seed: int = DEFAULT_SEED,
    ) -> Classifier:
        """Train on labelled vectors produced by ``preprocessor`` and optionally oversampled."""
        if not class_sizes:
            raise ValueError("Cannot train a model without training rows.")
        train_data = LabelledVectors(
            vectors, class_sizes, np.arange(preprocessor.width), seed
        )
        return cls(
            preprocessor,
            candidates,
            get_model_family(candidates[0]).fit(train_data, candidates),
        )

    @property
    def family(self) -> ModelFamily:
        """The model family of the candidates."""
        return get_model_family(self.candidates[0])

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the first candidate's class as ``predicted``. Needs no shuffle and supports streaming DataFrames."""
        class_name = self.preprocessor.labels.decode(col("codes")[0])
        return self._with_codes(df).select(*df.columns, class_name.alias("predicted"))

    def predict_each(self, df: DataFrame) -> DataFrame:
        """Return each row once per candidate, with the zero-based ``candidate`` index and its ``predicted`` class."""
        # Use an outer explode: before an inner one, Spark would add a filter that runs the model a second time.
        exploded = self._with_codes(df).select(
            *df.columns, posexplode_outer("codes").alias("candidate", "code")
        )
        return exploded.withColumn(
            "predicted", self.preprocessor.labels.decode(col("code"))
        ).drop("code")

    def _with_codes(self, df: DataFrame) -> DataFrame:
        model = broadcast(df.sparkSession, self.model)

        def predict_classes(vectors: SparseRows) -> pa.Array:
            return to_list_array(
                model.value.predict(vectors.keeping(vectors.weights != 0)).astype(
                    np.int32
                )
            )

        return self.preprocessor.map_vectors(df, predict_classes, "codes", "array<int>")

    def save(self, path: str) -> None:
        """Save the model with its settings, features and class names."""
        spark = self.preprocessor.levels.sparkSession
        state = _SavedModel(list(self.candidates), self.model)
        mark_incomplete(spark, path)
        run_concurrently(
            spark,
            lambda: save_state(spark, f"{path}/state", state),
            lambda: self.preprocessor.save(f"{path}/preprocessor"),
        )
        mark_complete(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by :meth:`save`."""
        if not is_complete(spark, path):
            raise FileNotFoundError(f"Cannot find a completely saved model at {path}")
        state = load_state(spark, f"{path}/state", _SavedModel)
        return cls(
            Preprocessor.load(spark, f"{path}/preprocessor"),
            state.candidates,
            state.model,
        )


@dataclass(frozen=True)
class _SavedModel:
    candidates: list[Settings]
    model: Model
