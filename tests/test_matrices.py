"""Test feature matrix jobs against dense linear algebra reference results."""

import numpy as np
import pytest
from spendsift.linalg import sharded
from spendsift.linalg.sharded import LabelledVectors
from spendsift.linalg.sparse import SparseRows


def collect_sparse_rows(vectors_df):
    return SparseRows.from_arrow(vectors_df.orderBy("row_id").toArrow()["entries"])


def compute_row_count_and_column_sums(num_columns, block):
    return [
        np.array([len(block.labels)]),
        np.bincount(block.vectors.slots, block.vectors.weights / 3, num_columns),
    ]


def test_rejects_matrix_exceeding_max_columns_before_fitting(spark):
    with pytest.raises(ValueError, match="feature columns at most"):
        LabelledVectors(spark.range(0), {}, np.arange(sharded.MAX_COLUMNS + 1))
