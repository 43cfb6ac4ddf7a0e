"""Jobs whose result is an estimate or a model are checked against exact
brute-force answers computed with DuckDB or NumPy over the same tables."""

import math
import os

import numpy as np
import pytest

from quarry.plans import doors, invoices, iot, taxes
from tests.compare import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


def _rank_ok(values, v, q, tol):
    """Whether ``v`` is a value of ``values`` whose rank is within ``tol``
    of the exact rank of quantile ``q``."""
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    if not np.any(np.isclose(values, v, rtol=0, atol=1e-9)):
        return False
    target = math.ceil(q * n)
    lo = np.searchsorted(values, v - 1e-9, "left") + 1
    hi = np.searchsorted(values, v + 1e-9, "right")
    return lo - tol <= target <= hi + tol


def test_invoice_total_quantiles_are_actual_values_within_rank_error(spark, sf, con):
    got = invoices.invoice_total_quantiles_approx(spark, sf).collect()
    data = con.sql(
        "SELECT billing_country, total::DOUBLE FROM (SELECT DISTINCT * FROM invoices) WHERE total IS NOT NULL"
    ).fetchall()
    groups = {}
    for c, t in data:
        groups.setdefault(c, []).append(t)
    assert {r.billing_country for r in got} == set(groups)
    for r in got:
        vals = groups[r.billing_country]
        assert r.n == len(vals)
        tol = max(1, 0.01 * len(vals))
        assert _rank_ok(vals, float(r.p50), 0.5, tol) and _rank_ok(vals, float(r.p90), 0.9, tol)


def _within(est, exact):
    return est == exact if exact <= 100 else abs(est - exact) <= 0.05 * exact


def test_distinct_device_sketches(spark, sf, con):
    got = {(r.country, r.kind): r.devices for r in iot.iot_distinct_devices_approx(spark, sf).collect()}
    exact = {(c, k): n for c, k, n in con.sql(iot.IOT_DISTINCT_DEVICES_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    assert all(_within(got[k], exact[k]) for k in exact)


def test_daily_active_doors(spark, sf, con):
    got = {r.day: r.active_doors for r in doors.daily_active_doors_approx(spark, sf).collect()}
    exact = dict(con.sql(doors.DAILY_ACTIVE_DOORS_EXACT_SQL).fetchall())
    assert set(got) == set(exact)
    assert all(_within(got[d], exact[d]) for d in exact)


def test_kind_lcd_independence_statistic(spark, sf, con):
    got = iot.iot_kind_lcd_independence(spark, sf).first()
    cells = con.sql(
        "SELECT kind, lcd, count(*) FROM (SELECT DISTINCT device_id,"
        " regexp_replace(lower(device_name), '-[^-]*$', '') AS kind, lcd FROM iot_devices WHERE lcd IS NOT NULL)"
        " GROUP BY 1, 2"
    ).fetchall()
    kinds = sorted({k for k, _, _ in cells})
    colours = sorted({c for _, c, _ in cells})
    table = np.zeros((len(kinds), len(colours)))
    for k, c, n in cells:
        table[kinds.index(k), colours.index(c)] = n
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    stat = ((table - expected) ** 2 / expected).sum()
    assert got.statistic == pytest.approx(stat)
    assert got.degrees_of_freedom == (len(kinds) - 1) * (len(colours) - 1)
    assert 0.0 <= got.p_value <= 1.0


def test_linear_model_matches_least_squares_on_train_areas(spark, sf):
    rows = taxes.market_count_linear_model(spark, sf).toPandas()
    feats = taxes.area_feature_table(spark, sf).toPandas().set_index("zipcode")
    train = rows[rows.split == "train"].set_index("zipcode")
    x = feats.loc[train.index, list(taxes.FEATURE_SUMS)].to_numpy(dtype=float)
    x = np.column_stack([x, np.ones(len(x))])
    coef, *_ = np.linalg.lstsq(x, feats.loc[train.index, "count"].to_numpy(dtype=float), rcond=None)
    assert np.allclose(x @ coef, train.raw_prediction.to_numpy(), rtol=1e-4, atol=1e-4)
    share = (rows.split == "test").mean()
    assert 0.15 < share < 0.45
    assert (rows.prediction == np.sign(rows.raw_prediction) * np.floor(np.abs(rows.raw_prediction) + 0.5)).all()
    assert ((rows.prediction == rows["count"]).astype(int) == rows.equal).all()


def test_forest_tuning_laws(spark, sf):
    rows = taxes.market_count_forest_tuning(spark, sf).toPandas()
    table = taxes.market_count_linear_model(spark, sf).toPandas()
    train_labels = table[table.split == "train"]["count"]
    assert set(rows.zipcode) == set(table[table.split == "test"].zipcode)
    assert rows.raw_prediction.between(train_labels.min(), train_labels.max()).all()
    assert rows.best_depth.isin([5, 10]).all() and rows.best_trees.isin([20, 60]).all()
    assert rows.best_depth.nunique() == 1 and rows.best_trees.nunique() == 1


def test_keyed_invoice_sample_size(spark, sf, con):
    got = invoices.invoice_keyed_sample(spark, sf)
    kept = {r.invoice_id for r in got.select("invoice_id").collect()}
    n = con.sql("SELECT count(DISTINCT invoice_id) FROM invoices").fetchall()[0][0]
    assert abs(len(kept) - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7)
    again = {r.invoice_id for r in invoices.invoice_keyed_sample(spark, sf).select("invoice_id").collect()}
    assert kept == again


def test_linear_metrics_match_numpy_on_test_rows(spark, sf):
    rows = taxes.market_count_linear_model(spark, sf).toPandas()
    test = rows[rows.split == "test"]
    y, p = test["count"].to_numpy(float), test.prediction.to_numpy(float)
    m = taxes.market_count_linear_metrics(spark, sf).first()
    assert m.rows == len(test)
    assert m.exact_match_rate == pytest.approx(np.mean(p == y))
    assert m.mse == pytest.approx(np.mean((p - y) ** 2))
    assert m.mae == pytest.approx(np.mean(np.abs(p - y)))
    assert m.rmse == pytest.approx(np.sqrt(np.mean((p - y) ** 2)))
    assert m.r2 == pytest.approx(1 - np.sum((p - y) ** 2) / np.sum((y - y.mean()) ** 2))
    assert m.explained_variance == pytest.approx(np.mean((p - y.mean()) ** 2))


def test_forest_metrics_match_numpy_on_its_scored_rows(spark, sf):
    rows = taxes.market_count_forest_tuning(spark, sf).toPandas()
    y, p = rows["count"].to_numpy(float), rows.prediction.to_numpy(float)
    m = taxes.regression_metrics(spark.createDataFrame(rows), "count").first()
    assert m.rows == len(rows)
    assert m.mse == pytest.approx(np.mean((p - y) ** 2))
    assert m.mae == pytest.approx(np.mean(np.abs(p - y)))
    assert m.r2 == pytest.approx(1 - np.sum((p - y) ** 2) / np.sum((y - y.mean()) ** 2))
