"""Test aggregation over rows packed into multi-row blocks."""

import numpy as np
import pytest

from casemill.mining.kmeans import Clustering, _cluster_sums
from casemill.ml.blocks import PackedRows


@pytest.mark.parametrize("rows", [0, 25_001])
def test_packing_reduces_record_count_and_preserves_sums(spark, rows):
    packed = PackedRows(spark.range(rows).selectExpr("id AS x", "1 AS y"), ["x", "y"])
    assert packed.sum(lambda block: block.sum(axis=0), (2,), 2).tolist() == [
        rows * (rows - 1) / 2,
        rows,
    ]
    assert packed.packs.count() <= rows / 50


def test_equidistant_point_is_assigned_only_to_first_centroid(table):
    centroids = np.array([[-1.0], [1.0]])
    assert _cluster_sums(np.zeros((1, 1)), 1.0, centroids).tolist() == [
        [1, 1, 0],
        [0, 0, 0],
    ]
    assert table("x double", [(0.0,)]).select(
        Clustering(["x"], centroids, 0.0, 0).nearest()
    ).first()[0] == (1.0, 0)
