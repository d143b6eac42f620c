"""Test jobs on synthetic tables with over 10,000 distinct years, as a misaligned column would produce."""

from datetime import datetime

import numpy as np
import pytest

from panelmill.models import regressions
from panelmill.streaming import loads
from tests import odd_tables

OUTLIER_YEARS = range(3000, 3000 + 7 * 10_500, 7)


@pytest.fixture(scope="module")
def stray_dir(spark, tmp_path_factory) -> str:
    tables = odd_tables.build_tables(finite=True)
    now = datetime(2024, 6, 1)
    for i, year in enumerate(OUTLIER_YEARS):
        raw_values = str(year), "AA", 1, f"Stray {i // 3}", "2" if i % 4 else "n/d"
        tables["bronze_accounts"].append((10**6 + i, *raw_values, *[None] * 6, now))
        tables["panel_revisions"].append(
            (10**6 + i, "Una", year, "upsert", 1.0, now, now, None)
        )
        # Add short series that each overlap the next by one year, plus one series covering half of all years.
        tables["silver_panel"] += [
            (f"Stray {i + offset}", year, 1.0 + i % 5 + offset) for offset in (0, 1)
        ]
        tables["silver_panel"] += [("Long", year, 1.0 + i % 3)] * (i % 2)
    return odd_tables.write(tmp_path_factory.mktemp("stray"), tables)


def test_fixed_effect_residuals_sum_to_zero_with_outlier_years(spark, stray_dir):
    fitted_pdf = regressions.panel_fixed_effects(spark, stray_dir).toPandas()
    assert set(OUTLIER_YEARS) < set(fitted_pdf.ano) and set(
        fitted_pdf.year_index[fitted_pdf.ano == OUTLIER_YEARS[0]]
    ) == {1.0}
    for key in ("municipio", "ano"):
        assert (
            np.log(fitted_pdf.residual_ratio).groupby(fitted_pdf[key]).sum().abs().max()
            < 1e-8
        )
