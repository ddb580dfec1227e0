"""Profiles and data-quality checks against their DuckDB statements."""

import pytest

from panelcast.operators import profile as PR
from panelcast.operators import validation as V
from panelcast.plans import jobs as J
from tests.compare import assert_matches_sql

CASES = [
    (J.rows_per_shop, PR.ROWS_PER_SHOP_SQL),
    (J.rows_per_period, PR.ROWS_PER_PERIOD_SQL),
    (J.distinct_keys, PR.DISTINCT_KEYS_SQL),
    (J.last_period, PR.LAST_PERIOD_SQL),
    (J.describe_sales, PR.DESCRIBE_SALES_SQL),
    (J.repeated_sales_rows, PR.REPEATED_SALES_ROWS_SQL),
    (J.sales_validation_quarantine, V.SALES_VALIDATION_QUARANTINE_SQL),
    (J.requests_validation, V.REQUESTS_VALIDATION_SQL),
    (J.reference_integrity_report, V.REFERENCE_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_profiles(spark, small_dir, odd_dir, duck_small, duck_odd, job, sql, which):
    folder, con = (small_dir, duck_small) if which == "small" else (odd_dir, duck_odd)
    assert_matches_sql(job(spark, folder), con, sql, rel=1e-9)


def test_approx_describe_within_rank_bounds(spark, small_dir, duck_small):
    got = {(r[0], r[1]): r[2] for r in J.approx_describe_sales(spark, small_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck_small.execute(PR.DESCRIBE_SALES_SQL).fetchall()}
    assert set(got) == set(exact)
    for c in PR.NUMERIC_COLUMNS:
        vals = sorted(v[0] for v in duck_small.execute(
            f"SELECT {c}::DOUBLE FROM sales_train WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)").fetchall())
        n = len(vals)
        for stat, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            lo = vals[max(0, int((n - 1) * (q - 0.01)))]
            hi = vals[min(n - 1, int(-(-((n - 1) * (q + 0.01)) // 1)))]
            assert lo <= got[(c, stat)] <= hi
        for stat in ("count", "mean", "std", "min", "max"):
            assert got[(c, stat)] == pytest.approx(exact[(c, stat)], rel=1e-9)


def test_approx_items_per_shop_month(spark, small_dir, duck_small):
    from panelcast.operators.clean import CLEAN_SALES_SQL

    exact = {(r[0], r[1]): r[2] for r in duck_small.execute(
        f"SELECT date_block_num, shop_id, COUNT(DISTINCT item_id) FROM ({CLEAN_SALES_SQL}) GROUP BY 1, 2").fetchall()}
    got = {(r[0], r[1]): r[2] for r in J.approx_items_per_shop_month(spark, small_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
