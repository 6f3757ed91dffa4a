"""Survival estimates from interval-censored lifetimes."""

from __future__ import annotations

from datetime import timedelta

import builders as T
import pytest

from webhealth.operators.survival import lifetimes, site_survival

#: Weeks to relapse of 21 leukaemia patients (Freireich et al., 1963), and of those still well.
RELAPSED, WELL = [6, 6, 6, 7, 10, 13, 16, 22, 23], [6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35]
PRODUCT_LIMIT = {5: 1, 6: 0.857, 7: 0.807, 10: 0.753, 13: 0.690, 16: 0.627, 22: 0.538, 23: 0.448, 35: 0.448}


def test_textbook_curve_and_wide_intervals(spark):
    rows = [(1, t - 1, t) for t in RELAPSED] + [(1, t, None) for t in WELL]
    rows += [(2, 0, 2), (2, 0, 2), (2, 1, 3), (2, 4, None)] + [(3, 0, None)]
    got = {(r["band"], r["t"]): r for r in site_survival(
        spark.createDataFrame(rows, "band int, a int, b int")).collect()}
    assert {t: got[1, t]["survival"] for t in PRODUCT_LIMIT} == pytest.approx(PRODUCT_LIMIT, abs=0.003)
    assert [got[2, t]["survival"] for t in range(5)] == pytest.approx([1, 1, 0.25, 0.25, 0.25], abs=0.01)
    assert got[3, 0]["survival"] == 1 and got[1, 0]["n_sites"] == 21
    assert len(got) == 36 + 5 + 1


def test_lifetimes(spark):
    at = lambda days: T.T0 + timedelta(days=days)
    captures = [("a", at(0)), ("a", at(45)), ("b", at(10)), ("c", at(0))]
    verdicts = [("a", False, at(20)), ("a", False, at(95)), ("b", True, at(100)), ("b", False, at(50)),
                ("x", True, at(1))]
    got = lifetimes(spark.createDataFrame(captures, "name string, ts timestamp"),
                    spark.createDataFrame(verdicts, "name string, is_alive boolean, ts timestamp"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, 4), ("b", 3, None), ("c", 0, None)]
