"""Generic measures over the star agree with the fixed dashboard reports."""

import os

import pytest

from compare import normalized_rows
from ledgerlens import queries
from ledgerlens.plans.star import Star, evaluate
from ledgerlens.queries import _Context


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    return _Context(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def star(ctx):
    return Star(ctx.fact, ctx.dim_account, ctx.customer_360, ctx.fact_loans, ctx.dim_date)


def _rows(df, cols=None):
    cols = cols or df.columns
    return normalized_rows([r.asDict() for r in df.select(*cols).collect()], cols)


def test_balance_and_loan_measures(star, spark, ctx):
    got = evaluate(star, ["m_total_balance", "m_customer_count", "m_account_count", "m_balance_per_customer",
                          "m_active_account_share"])
    want = queries.balance_measures(spark, ctx.data_dir)
    assert _rows(got) == _rows(want)
    got = evaluate(star, ["m_loan_outstanding", "m_loan_overdue", "m_npl_ratio", "m_avg_interest_rate"])
    assert _rows(got) == _rows(queries.loan_measures(spark, ctx.data_dir))


def test_slices_equal_the_fixed_slices(star, spark, ctx):
    got = evaluate(
        star, ["m_transaction_count", "m_total_amount", "m_suspect_count", "m_fraud_rate", "m_avg_risk_score"],
        by=["Agence", "TypeTransaction"], filters={"calendar.Year": [2024]},
    )
    want = queries.slice_by_branch_type(spark, ctx.data_dir)
    cols = ["Agence", "TypeTransaction", "transaction_count", "total_amount", "suspect_count", "fraud_rate", "avg_risk_score"]
    assert _rows(got) == _rows(want.select(*cols))
    got = evaluate(
        star, ["m_transaction_count", "m_total_amount", "m_suspect_count"], by=["AnneeMois"],
        filters={"customers.TypeClient": ["Small Business"]},
    )
    assert _rows(got) == _rows(queries.slice_by_customer_type(spark, ctx.data_dir))


def test_month_measures_equal_month_reports(star, spark, ctx):
    got = {r["AnneeMois"]: r for r in evaluate(star, ["m_amount_prev_month", "m_amount_mom", "m_amount_ytd"]).collect()}
    mom = {r["AnneeMois"]: r for r in queries.amount_month_over_month(spark, ctx.data_dir).collect()}
    ytd = {r["AnneeMois"]: r["amount_ytd"] for r in queries.amount_ytd(spark, ctx.data_dir).collect()}
    assert set(got) == set(mom) == set(ytd)
    for m in got:
        assert got[m]["m_amount_prev_month"] == mom[m]["amount_prev_month"]
        assert got[m]["m_amount_ytd"] == ytd[m]
        a, b = got[m]["m_amount_mom"], mom[m]["amount_mom"]
        assert (a is None and b is None) or abs(a - b) < 1e-12


def test_month_measures_of_groups_add_up(star):
    """Rows without a known account are a group too."""
    names = ["m_amount_prev_month", "m_amount_ytd"]
    whole = {r.AnneeMois: r for r in evaluate(star, names).collect()}
    groups = evaluate(star, names, by=["StatutCompte"]).collect()
    assert any(r.StatutCompte is None for r in groups)
    for month in ("2023-12", "2024-12"):
        for name in names:
            assert sum(r[name] or 0 for r in groups if r.AnneeMois == month) == whole[month][name]


def test_fixed_status_ignores_a_status_filter(star):
    everything = evaluate(star, ["m_loan_overdue", "m_loan_outstanding"]).first()
    only_active = evaluate(star, ["m_loan_overdue", "m_loan_outstanding"], filters={"loans.StatutPret": ["Active"]}).first()
    assert only_active["m_loan_overdue"] == everything["m_loan_overdue"]
    assert only_active["m_loan_outstanding"] < everything["m_loan_outstanding"]
