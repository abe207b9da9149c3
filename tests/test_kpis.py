"""KPI rules on a hand-made region, under both win rules."""

from __future__ import annotations

from adlens.operators.reports import area_kpis, event_kpis
from tests.rows import log_df

KEYS = ("requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice",
        "adpayment")
ROWS = [
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 2, 1, 1, 1, 0, 7, 900.0, 900.0),
    (1, 3, 1, 1, 1, 1, 7, 2000.0, 3000.0),
    (1, 4, 1, 1, 1, 1, 0, 500.0, 1000.0),
    (2, 0, 1, 0, 0, 1, 0, 700.0, 700.0),
    (3, 0, 1, 0, 0, 0, 0, 0.0, 0.0),
    (3, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
]


def region(spark):
    return log_df(spark, [dict(zip(KEYS, r), provincename="P", cityname="C", sessionid=f"k{i}")
                          for i, r in enumerate(ROWS, 1)])


def test_independent_and_exclusive_rules(spark):
    ind = area_kpis(region(spark)).first().asDict()
    exc = area_kpis(region(spark), "exclusive").first().asDict()
    expect = dict(rawReq=4, effReq=3, adReq=1, rtbReq=2, winReq=2, adShow=1, adClick=1, adCost=2.5, adPayment=4.0)
    assert {k: ind[k] for k in expect} == expect
    assert {k: exc[k] for k in expect} == {**expect, "winReq": 1}


def test_event_contributions_sum_to_report(spark):
    rows = {r.sessionid: r for r in event_kpis(region(spark)).collect()}
    assert rows["k3"].winReq == 1 and rows["k3"].winReqExclusive == 0 and rows["k3"].rtbReq == 1
    assert rows["k4"].winReqExclusive == 1
    assert sum(r.adCost for r in rows.values()) == 2.5


def test_empty_region_is_a_group_and_zero_groups_kept(spark):
    df = log_df(spark, [dict(provincename="", cityname="", requestmode=9), dict(provincename="A ", cityname="x")])
    out = {(r.provincename, r.cityname): r for r in area_kpis(df).collect()}
    assert set(out) == {("", ""), ("A ", "x")}
    assert out[("", "")].rawReq == 0 and out[("", "")].adCost == 0.0
