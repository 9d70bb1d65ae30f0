"""Curve sketching processes a bounded number of points at a time, for one large group or many small groups."""

import pytest

from featuresweep.operators import curve_sketch
from featuresweep.operators.curve_sketch import estimate_auc

N_ROWS = 900_000


@pytest.mark.parametrize("group_rows, tolerance", [(N_ROWS, 0.002), (1_800, 1e-12)])
def test_large_partition_is_not_fully_materialized(
    spark, monkeypatch, group_rows, tolerance
):
    n_over_limit = spark.sparkContext.accumulator(0)
    original_init = curve_sketch._Curves.__init__

    class InstrumentedCurves(curve_sketch._Curves):
        def __init__(self, sizes, *columns):
            n_over_limit.add(int(sizes.sum() > 100_000))
            original_init(self, sizes, *columns)

    monkeypatch.setattr(curve_sketch, "_Curves", InstrumentedCurves)
    permuted_df = spark.range(N_ROWS, numPartitions=1).selectExpr(
        f"id * 7919 % {N_ROWS} AS id"
    )
    scores_df = permuted_df.selectExpr(
        f"nullif(id div {group_rows}, 0) AS name", "id AS score", "id % 2 AS label"
    )
    rows = estimate_auc(scores_df, ["name"]).collect()
    n_per_class = group_rows // 2
    assert [(row.n_pos, row.n_neg) for row in rows] == [(n_per_class, n_per_class)] * (
        N_ROWS // group_rows
    )
    assert [row.au_roc for row in rows] == pytest.approx(
        [(n_per_class + 1) / group_rows] * len(rows), abs=tolerance
    )
    assert n_over_limit.value == 0
