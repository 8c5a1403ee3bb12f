"""Tests for computing bin edges and binned cells together."""

import numpy as np
from pyspark.sql.functions import expr, udf

from mailtide.operators.binning import compute_edges_and_cells
from mailtide.operators.boosting import fit_boosted_trees
from mailtide.settings import Training


def test_fit_evaluates_each_feature_value_once(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def counting_udf(number):
        call_count.add(1)
        return float(number)

    df = spark.range(500).select(
        counting_udf("id").alias("feature"), expr("id div 250 AS label")
    )
    fit_boosted_trees([df], 1, Training(trees=1, depth=1))
    assert call_count.value == 500


def test_bins_every_row_regardless_of_feature_cardinality(spark):
    moduli = [1, 255, 256, 257, 60_000]
    features = (f"double(id % {modulus}) AS mod_{modulus}" for modulus in moduli)
    df = spark.range(0, 120_000, 1, 2).selectExpr(*features, "id % 2 AS label")
    bin_edges, cells = compute_edges_and_cells(df, len(moduli), bins=32, tasks=2)
    blocks = [
        np.vstack(columns).repeat(weights, axis=1)
        for *columns, weights in cells.collect()
    ]
    ids = np.arange(120_000)
    expected = [
        np.searchsorted(edges, ids % modulus)
        for edges, modulus in zip(bin_edges, moduli)
    ]
    assert [len(edges) for edges in bin_edges] == [0, 31, 31, 31, 31]
    assert sorted(np.hstack(blocks).T.tolist()) == sorted(
        np.array([*expected, ids % 2]).T.tolist()
    )
