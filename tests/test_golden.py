"""Reports on the hand-made fixture, where each excluded row has a single reason."""

from decimal import Decimal

import pytest
from lendspark.operators import disbursements as disb
from lendspark.operators import portfolio as pf
from lendspark.operators import roster
from tests.fixtures import ADVISORS, AS_OF, PERIOD, POLICY, build, rows


def test_daily_disbursements(spark):
    src = build(spark)
    df = disb.daily_disbursements(src, AS_OF, POLICY)
    assert {r.business_date for r in df.collect()} == {AS_OF}
    assert {r.period for r in df.collect()} == {PERIOD}
    assert rows(df, "agency_id", "loan_count", "loan_amount") == [
        (2, 1, Decimal("600.00")),
        (3, 1, Decimal("0.00")),
        (9, 1, Decimal("300.00")),
        (10, 2, Decimal("3000.30")),
        (98, 1, Decimal("800.00")),
    ]


def test_agency_portfolio(spark):
    src = build(spark)
    df = pf.agency_portfolio(src, PERIOD, POLICY)
    assert rows(df, "agency_id", "opening_balance") == [
        ("01", Decimal("400.00")), ("02", Decimal("600.00")), ("06", Decimal("1200.00")),
        ("09", Decimal("130.00")), ("10", Decimal("2500.10"))]
    assert {(r.arrears9_target, r.arrears31_target) for r in df.collect()} == {
        (Decimal("0.1000"), Decimal("0.0200"))}
    nxt = pf.agency_portfolio(src, "202608", POLICY)
    assert rows(nxt, "agency_id", "opening_balance") == [("02", Decimal("550.00"))]


def test_advisor_portfolio_and_load(spark):
    src = build(spark)
    df = pf.advisor_portfolio(src, PERIOD, POLICY)
    expected = [("AA10", "10", Decimal("2500.10")), ("BB16", "06", Decimal("1200.00")),
                ("CC9", "09", Decimal("130.00")), ("DD1", "01", Decimal("400.00")),
                ("DD1", "02", Decimal("600.00"))]
    assert rows(df, "advisor_id", "agency_id", "opening_balance") == expected
    load = pf.advisor_portfolio_load(df)
    assert rows(load, "advisor_id", "opening_balance") == [(a, b) for a, _, b in expected]


@pytest.mark.parametrize("login,expected", [
    ("X11", "11"), ("X12", "12"), ("X13", "13"), ("X110", "10"), ("X17", "07"), ("X9", "98"),
    ("X16", "06"), ("X26", "06"), ("x12  ", "12")])
def test_agency_rule_for_98(spark, login, expected):
    adv = [(1, login, "98", "A", 1, "N1", True)]
    src = build(spark, advisors=adv)
    assert rows(roster.analyst_agency_resolution(src, POLICY), "agency_id") == [(expected,)]


def test_agency_rule_other_homes(spark):
    adv = [(1, "X9", "02", "A", 1, "N1", True), (2, "Y9", "01", "A", 1, "N1", True),
           (3, "Y8", "01 ", "A", 1, "N1", True), (4, "Z1", None, "A", 1, "N1", True)]
    src = build(spark, advisors=adv)
    out = rows(roster.analyst_agency_resolution(src, POLICY), "analyst_id", "agency_id",
               "agency_number")
    assert out == [(1, "02", 2), (2, "09", 9), (3, "01", 1), (4, None, None)]


def test_lower_case_padded_login_changes_nothing(spark):
    adv = [("aa10  " if a[1] == "AA10" else a[1]) for a in ADVISORS]
    advisors = [(a[0], u, *a[2:]) for a, u in zip(ADVISORS, adv)]
    src = build(spark, advisors=advisors)
    before = rows(disb.daily_disbursements(build(spark), AS_OF, POLICY),
                  "agency_id", "loan_count", "loan_amount")
    assert rows(disb.daily_disbursements(src, AS_OF, POLICY),
                "agency_id", "loan_count", "loan_amount") == before


def test_second_staff_record_doubles_portfolio_only(spark):
    src = build(spark, extra_staff=("N1",))
    ag = dict(rows(pf.agency_portfolio(src, PERIOD, POLICY), "agency_id", "opening_balance"))
    assert ag["10"] == Decimal("5000.20")
    daily = dict((a, c) for a, c, _ in rows(disb.daily_disbursements(src, AS_OF, POLICY),
                                            "agency_id", "loan_count", "loan_amount"))
    assert daily[10] == 2


def test_null_agency_is_its_own_group(spark):
    advisors = [(a[0], a[1], None if a[0] == 5 else a[2], *a[3:]) for a in ADVISORS]
    src = build(spark, advisors=advisors)
    daily = rows(disb.daily_disbursements(src, AS_OF, POLICY), "agency_id", "loan_count")
    assert (None, 1) in daily
    ag = pf.agency_portfolio(src, PERIOD, POLICY).collect()
    assert any(r.agency_id is None for r in ag)


def test_non_numeric_agency_fails_daily_but_not_portfolio(spark):
    advisors = [(a[0], a[1], "AB" if a[0] == 5 else a[2], *a[3:]) for a in ADVISORS]
    src = build(spark, advisors=advisors)
    with pytest.raises(Exception):
        disb.daily_disbursements(src, AS_OF, POLICY).collect()
    ag = dict(rows(pf.agency_portfolio(src, PERIOD, POLICY), "agency_id", "opening_balance"))
    assert ag["AB"] == Decimal("600.00")


def test_detail_rows_match_the_aggregate(spark):
    src = build(spark)
    detail = disb.disbursement_detail(src, AS_OF, POLICY)
    assert sorted(r.note_id for r in detail.collect()) == ["1", "12", "2", "5", "7", "8"]


def test_exclusion_summaries(spark):
    src = build(spark)
    out = dict((r, (n, a)) for r, n, a in rows(
        disb.eligibility_exclusion_summary(src, AS_OF, POLICY), "reason", "loan_rows", "amount_total"))
    assert out["product"] == (2, Decimal("1200.00"))
    assert out["no_balance"] == (2, Decimal("270.00"))
    assert out["inactive"] == (1, Decimal("900.00"))
    assert out["not_credit_group"] == (1, Decimal("110.00"))
    assert out["excluded_login"] == (1, Decimal("120.00"))
    assert out["eligible"] == (6, Decimal("4700.30"))
    port = dict((r, n) for r, n, _ in rows(
        pf.portfolio_exclusion_summary(src, PERIOD, POLICY), "reason", "snapshot_rows", "balance_total"))
    assert port == {"non_positive": 2, "inactive": 1, "not_credit_group": 1, "excluded_login": 1,
                    "no_staff": 1, "kept": 7}
