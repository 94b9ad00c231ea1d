"""Option series written wide and unpivoted: compared with a pandas expansion of the long series."""

import pandas as pd
import pytest

from tests.compare import assert_same_rows
from trendweave.plans import comparisons


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_unpivot_gives_every_option_of_the_category_per_date(spark, request, scale):
    root = request.getfixturevalue(scale)
    got = comparisons.unpivot_long(spark, root)
    assert got.columns == ["category_id", "geo_code", "date", "option", "value"]
    opts = comparisons.options_table(spark, root).select("category_id", "geo_code", "date", "option", "value")
    pdf = pd.DataFrame([tuple(r) for r in opts.collect()], columns=opts.columns)
    cells = pdf.groupby(["category_id", "geo_code", "date", "option"], dropna=False)["value"].sum(min_count=1)
    expected = []
    for cat, g in pdf.groupby("category_id"):
        names = sorted(g["option"].unique())
        for geo, day in g[["geo_code", "date"]].drop_duplicates().itertuples(index=False, name=None):
            for name in names:
                v = cells.get((cat, geo, day, name))
                expected.append((cat, geo, day, name, None if v is None or pd.isna(v) else float(v)))
    assert_same_rows([tuple(r) for r in got.collect()], expected, scale)
