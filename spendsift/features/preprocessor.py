"""Feature pipeline that converts cleaned transactions to sparse vectors, fitted on training data only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, struct

from spendsift.features.indicators import (
    LEVELS_SCHEMA,
    SLOT_COLUMNS,
    fit_category_levels,
    with_level_slots,
)
from spendsift.features.labels import LabelCodes
from spendsift.features.scaling import Scaler
from spendsift.features.text import TermWeights, VocabularySettings, count_logarithms
from spendsift.functions.text import tokenize_batch, to_lowercase
from spendsift.linalg.sparse import SparseRows
from spendsift.schemas import ENTRIES_TYPE
from spendsift.sources.model_store import load_state, save_state
from spendsift.sources.tables import read_table, write_table
from spendsift.tasks import map_column
from spendsift.workspace import run_concurrently, local_frame, repartition_for_compute


@dataclass(frozen=True)
class Preprocessor:
    """Fitted feature pipeline. Vectors contain TF-IDF weights, then one-hot indicators, then numeric features."""

    text: TermWeights
    levels: DataFrame
    level_count: int
    scaler: Scaler
    labels: LabelCodes

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        vocabulary: VocabularySettings | TermWeights = VocabularySettings(),
    ) -> Preprocessor:
        """Fit all components, reusing ``vocabulary`` if already fitted. Each component scans only its own columns."""

        def fit_and_count_levels() -> tuple[DataFrame, int]:
            levels_df = fit_category_levels(train_df)
            return levels_df, levels_df.count()

        term_weights, (levels_df, level_count), scaler, labels = run_concurrently(
            train_df.sparkSession,
            lambda: (
                vocabulary
                if isinstance(vocabulary, TermWeights)
                else TermWeights.fit(train_df, vocabulary)
            ),
            fit_and_count_levels,
            lambda: Scaler.fit(train_df),
            lambda: LabelCodes.fit(train_df),
        )
        return cls(term_weights, levels_df, level_count, scaler, labels)

    @classmethod
    def fit_for_training(
        cls,
        train_df: DataFrame,
        vocabulary: VocabularySettings | TermWeights = VocabularySettings(),
    ) -> Preprocessor:
        """Run :meth:`fit` and round the scaler for bitwise reproducibility, since training amplifies any difference."""
        fitted = cls.fit(train_df, vocabulary)
        return replace(fitted, scaler=fitted.scaler.rounded())

    @property
    def width(self) -> int:
        """The number of features."""
        return self._first_numeric_slot + len(self.scaler.moments)

    @property
    def _first_numeric_slot(self) -> int:
        return len(self.text.terms) + self.level_count

    def feature_names(self) -> DataFrame:
        """Return a ``slot, feature`` row for each column of the feature matrix."""
        text_rows = enumerate(f"text__{term}" for term in self.text.terms)
        numeric_rows = enumerate(
            (f"numeric__{name}" for name in self.scaler.moments),
            self._first_numeric_slot,
        )
        indicators_df = self.levels.select(
            (col("slot") + len(self.text.terms)).alias("slot"),
            format_string("categorical__%s_%s", "field", "value").alias("feature"),
        )
        spark = self.levels.sparkSession
        return local_frame(
            spark, [*text_rows, *numeric_rows], "slot int, feature string"
        ).unionByName(indicators_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``entries`` sorted by slot, including zero-valued numeric features. Supports streaming DataFrames."""
        return self.map_vectors(df, SparseRows.to_arrow, "entries", ENTRIES_TYPE)

    def map_vectors(
        self,
        df: DataFrame,
        func: Callable[[SparseRows], pa.Array],
        output_col: str,
        result_type: str,
    ) -> DataFrame:
        """Assemble feature vectors and apply ``func`` in a single step, adding the result as ``output_col``."""
        fitted_state = (
            self.text,
            count_logarithms(df.sparkSession),
            self._first_numeric_slot,
        )

        def process_batch(batch: pa.Array) -> pa.Array:
            return func(_assemble_vectors(*fitted_state, batch))

        numeric_cols = (
            value.alias(feature) for feature, value in self.scaler.columns().items()
        )
        inputs = struct(
            to_lowercase("description"), struct(*SLOT_COLUMNS), struct(*numeric_cols)
        )
        result = map_column(df.sparkSession, inputs, process_batch, result_type)
        return with_level_slots(repartition_for_compute(df), self.levels).select(
            *df.columns, result.alias(output_col)
        )

    def labelled_vectors(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert transactions to the ``row_id, class_code, entries`` schema used by models and resampling."""
        return self.transform(df).select(
            col("txn_id").alias("row_id"),
            self.labels.encode(col("category")).alias("class_code"),
            "entries",
            *extra_cols,
        )

    def save(self, path: str) -> None:
        """Save the fitted state, along with feature names for downstream consumers of the matrices."""
        spark = self.levels.sparkSession
        state = _PreprocessorState(
            self.text, self.level_count, self.scaler, self.labels
        )
        run_concurrently(
            spark,
            lambda: save_state(spark, f"{path}/state", state),
            lambda: write_table(self.levels.hint("rebalance"), path, "levels"),
            lambda: write_table(
                self.feature_names().hint("rebalance"), path, "feature_names"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by :meth:`save`."""
        state = load_state(spark, f"{path}/state", _PreprocessorState)
        levels_df = read_table(spark, path, "levels", LEVELS_SCHEMA)
        return cls(state.text, levels_df, state.level_count, state.scaler, state.labels)


def _assemble_vectors(
    tf_idf: TermWeights, log_table: np.ndarray, first_numeric_slot: int, batch: pa.Array
) -> SparseRows:
    """Assemble sparse vectors from a batch of descriptions, category level slots and scaled numeric features."""
    descriptions, levels, numeric_features = batch.flatten()
    level_slots = np.column_stack([slots.fill_null(-1) for slots in levels.flatten()])
    values = np.column_stack(numeric_features.flatten())
    numeric_slots = np.broadcast_to(
        first_numeric_slot + np.arange(values.shape[1], dtype=np.int32), values.shape
    )
    slots = np.hstack([level_slots + len(tf_idf.terms), numeric_slots])
    weights = np.hstack([np.ones(level_slots.shape), values])
    is_set = np.hstack([level_slots >= 0, np.ones(values.shape, bool)])
    non_text_vectors = SparseRows.of_lengths(
        is_set.sum(axis=1), slots[is_set], weights[is_set]
    )
    return tf_idf.weigh(tokenize_batch(descriptions), log_table).followed_by(
        non_text_vectors
    )


@dataclass(frozen=True)
class _PreprocessorState:
    text: TermWeights
    level_count: int
    scaler: Scaler
    labels: LabelCodes
