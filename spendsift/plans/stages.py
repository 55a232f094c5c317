"""End-to-end pipeline from uploaded CSV files to an evaluated model. Restarts skip completed stages."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from spendsift.features.preprocessor import Preprocessor
from spendsift.models.classifier import Classifier
from spendsift.models.forest import ForestSettings
from spendsift.plans.cleaning import read_rulebook
from spendsift.plans.dataset import write_dataset
from spendsift.plans.features import prepare_features
from spendsift.plans.splitting import union_splits
from spendsift.plans.training import Training, publish_model
from spendsift.plans.uploads import load_uploads
from spendsift.schemas import LEDGER_SCHEMA, SOURCES, TABLE_SCHEMAS
from spendsift.sources.filesystem import is_complete, mark_complete, mark_incomplete
from spendsift.sources.tables import read_table, write_table
from spendsift.sources.uploads import RECORD_SCHEMA
from spendsift.workspace import new_scratch_path

logger = logging.getLogger(__name__)

STAGES = ("records", "dataset", "features", "training")

# An uploaded record's position in its feed is a composite of the file ID and the record number within that file.
_POSITION = "row_no struct<file_id:bigint,record_no:int>"
_SPLIT_SCHEMA = f"{LEDGER_SCHEMA}, {_POSITION}"
_PREDICTION_SCHEMA = f"{_POSITION}, category string, predicted string"


def run_all_stages(
    spark: SparkSession, data_dir: str, inbox: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the files in ``inbox``, build the dataset and features, and train and evaluate a random forest.

    ``data_dir`` supplies the taxonomy and rules. Each stage writes to its own directory in ``out_dir``, reads
    upstream results only from storage, and is marked complete as its last step. A rerun with the
    same ``out_dir`` resumes from the first stage without a completion marker.
    """
    out_dir = out_dir or new_scratch_path(spark, "stages")
    records_dir, dataset_dir, features_dir, training_dir = stage_dirs = [
        f"{out_dir}/{stage}" for stage in STAGES
    ]
    stage_runners = {
        records_dir: lambda: _load_records(spark, inbox, records_dir),
        dataset_dir: lambda: _build_dataset(spark, data_dir, records_dir, dataset_dir),
        features_dir: lambda: prepare_features(
            spark, dataset_dir, features_dir, oversample=False
        ),
        training_dir: lambda: _train_forest(
            spark, dataset_dir, features_dir, training_dir
        ),
    }
    for index, stage_dir in enumerate(stage_dirs):
        if is_complete(spark, stage_dir):
            logger.info("Skipping the finished stage in %s", stage_dir)
            continue
        for downstream_dir in stage_dirs[index + 1 :]:
            mark_incomplete(spark, downstream_dir)
        stage_runners[stage_dir]()
        mark_complete(spark, stage_dir)

    train_df = read_table(spark, dataset_dir, "train_set", _SPLIT_SCHEMA)
    predictions_df = read_table(spark, training_dir, "predictions", _PREDICTION_SCHEMA)
    return union_splits(train_df, predictions_df).select(
        "row_no.*", "category", "split", "predicted"
    )


def _load_records(spark: SparkSession, inbox: str, out_dir: str) -> None:
    write_table(load_uploads(spark, inbox, out_dir), out_dir, "records")


def _build_dataset(
    spark: SparkSession, data_dir: str, records_dir: str, out_dir: str
) -> None:
    records_df = read_table(spark, records_dir, "records", RECORD_SCHEMA)
    keyed_df = records_df.withColumn("row_no", struct("file_id", "record_no"))
    feeds = {source: keyed_df.where(col("source_name") == source) for source in SOURCES}
    taxonomy_df = read_table(spark, data_dir, "category_map")
    rulebook = read_rulebook(spark, data_dir)
    write_dataset(
        feeds,
        taxonomy_df,
        rulebook,
        out_dir,
        make_id=lambda: xxhash64("source_name", "row_no"),
    )


def _train_forest(
    spark: SparkSession, dataset_dir: str, features_dir: str, out_dir: str
) -> None:
    preprocessor = Preprocessor.load(spark, f"{features_dir}/preprocessor")
    vectors_df = read_table(
        spark, features_dir, "train_features", TABLE_SCHEMAS["feature_rows"]
    )
    start_time = time.perf_counter()
    classifier = Classifier.fit_vectors(
        vectors_df, preprocessor.labels.code_sizes, preprocessor, [ForestSettings()]
    )
    test_df = read_table(spark, dataset_dir, "test_set", _SPLIT_SCHEMA)
    publish_model(
        Training(classifier, time.perf_counter() - start_time),
        test_df,
        out_dir,
        keep=["row_no"],
    )
