"""Regional top-N mean of nation revenue against DuckDB, on the shared order tables."""

from __future__ import annotations

import pytest

from quarry.plans import regions
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_region_top_nation_mean(spark, folder):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(regions.region_top_nation_mean(spark, d), d, regions.REGION_TOP_NATION_MEAN_SQL)
