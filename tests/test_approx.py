"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

from collections import defaultdict

from compare import duck
from loanlake.plans import reference_sql, reports


def test_distinct_borrowers_within_error(spark, medium):
    got = {(r["date"], r["evaluation_chan"]): r["borrowers"] for r in reports.approx_distinct_borrowers(spark, medium).collect()}
    con = duck(medium)
    exact = con.sql(f"SELECT date, evaluation_chan, count(DISTINCT customer_id) FROM ({reference_sql.LOANS}) l "
                    "WHERE date IS NOT NULL GROUP BY ALL").fetchall()
    assert len(exact) == len(got)
    for d, ch, n in exact:
        est = got[(d, ch)]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_error(spark, medium):
    got = {(r["month"], r["currency_type"]): r for r in reports.approx_loan_amount_quantiles(spark, medium).collect()}
    con = duck(medium)
    amounts = defaultdict(list)
    for m, c, a in con.sql(f"SELECT strftime(date, '%Y-%m'), currency_type, loan_amount FROM ({reference_sql.LOANS}) l "
                           "WHERE date IS NOT NULL AND loan_amount IS NOT NULL").fetchall():
        amounts[(m, c)].append(a)
    assert set(amounts) == set(got)
    for key, values in amounts.items():
        n = len(values)
        row = got[key]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - q * n) <= max(1, 0.01 * n)


def test_heavy_hitters_thresholds(spark, medium):
    got = {r["customer_id"]: r["approx_loans"] for r in reports.heavy_hitter_customers(spark, medium).collect()}
    con = duck(medium)
    counts = dict(con.sql("SELECT NULLIF(customerId, ''), count(*) FROM loan_feed WHERE NULLIF(customerId, '') IS NOT NULL "
                          "GROUP BY 1").fetchall())
    total = sum(counts.values())
    for cid, n in counts.items():
        if n >= 0.01 * total:
            assert cid in got and abs(got[cid] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert cid not in got
