import numpy as np
import pytest

from papertrends.llm import weight_tables
from papertrends.llm.weight_tables import WeightTable

SHAPE = 2, 7_001, 5
SHARES = 0.75, 0.25
PRIOR = 2.0
CELLS = 0, 9, 35_005, 65_536, 70_009


@pytest.mark.parametrize("arrow_opens", [True, False])
def test_weight_updates_match_dense_reference(spark, staging, monkeypatch, arrow_opens):
    """Each row's gradient moves its cell's weight towards 1; the last block is only partly filled."""
    if not arrow_opens:
        monkeypatch.setattr(weight_tables, "_arrow_opens", lambda files: False)

    def accumulate_gradients(sums, weights, batch):
        cells = np.asarray(batch["cell"])
        np.add.at(sums.ravel(), cells, 1 - weights.ravel()[cells] + 1j)

    table = WeightTable.zeros(spark, SHAPE)
    weights, precision = np.zeros(SHAPE), np.full(SHAPE, PRIOR)
    for cells in (CELLS * 3, CELLS[1:] * 2, CELLS[:2]):
        cells_df = spark.createDataFrame(
            [(cell,) for cell in cells], "cell long"
        ).repartition(3)
        table = table.stepped(
            table.slopes(cells_df, accumulate_gradients), PRIOR, SHARES, staging.pin
        )
        sums = np.zeros(SHAPE, complex)
        accumulate_gradients(sums, weights, {"cell": cells})
        weights += sums.real / (precision + sums.imag / np.reshape(SHARES, (-1, 1, 1)))
        precision += sums.imag
    np.testing.assert_allclose(table.to_numpy(), weights, rtol=1e-6)


def test_weights_are_zero_before_any_update(spark):
    table = WeightTable.zeros(spark, SHAPE)
    for weights in (table.to_numpy(), table.loader()()):
        assert weights.shape == SHAPE and not weights.any()


def test_detects_filesystem_unsupported_by_arrow():
    assert not weight_tables._arrow_opens(["elsewhere://bucket/part-0.parquet"])
