import numpy as np

from cardlake.llm.blocks import block_bounds, blocks_of
from tests.llm.helpers import documents


def test_blocks_have_about_equal_text_size(spark):
    """Also where long texts have neighbouring ids."""
    sizes = np.array([20] * 2000 + [4000] * 100 + [0] * 50 + [20] * 2000)
    bounds = block_bounds(documents(spark, ["x" * int(n) for n in sizes]), 20_000)
    held = np.bincount(blocks_of(np.arange(len(sizes)), bounds), sizes)
    assert set(bounds) <= set(range(len(sizes))) and bounds[0] == 0
    assert len(held) >= 20 and held.max() < 2 * 20_000


def test_blocks_of_few_documents(spark):
    assert block_bounds(documents(spark, [None, "", "a"], start=3)).tolist() == [3]
    assert block_bounds(documents(spark, ["a"]).limit(0)).tolist() == []
    assert block_bounds(documents(spark, ["a" * 100]), 10).tolist() == [0]
