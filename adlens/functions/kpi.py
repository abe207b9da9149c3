"""The nine report measures: per-event contributions and their sums.

Each measure is a 0/1 count or a money amount per event; a report is the sum
of the contributions over its groups. Wins follow one of two rules: the
``independent`` rule counts every won event, the ``exclusive`` rule never
counts an event as a win when it was already counted as a bid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schema import KPI_COUNTS, KPI_MONEY, KPI_NAMES

WIN_RULES = ("independent", "exclusive")

# Contributions carry a prefix so they never clash with input columns such as
# ``adpayment`` (column names resolve without regard to case).
PREFIX = "kpi_"


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def _money(cond: Column, amount: str) -> Column:
    return F.when(cond, F.coalesce(F.col(amount), F.lit(0.0)) / F.lit(1000.0)).otherwise(F.lit(0.0))


def won() -> Column:
    return (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)


def bid_entered() -> Column:
    return (
        (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)
        & (F.col("adorderid") != 0)
    )


def contributions(win_rule: str = "independent", both_win_rules: bool = False) -> dict[str, Column]:
    """Per-event contribution columns keyed by measure name."""
    if win_rule not in WIN_RULES:
        raise ValueError(f"win_rule must be one of {WIN_RULES}")
    mode, node = F.col("requestmode"), F.col("processnode")
    effective = F.col("iseffective") == 1
    is_won = F.coalesce(won(), F.lit(False))
    is_bid = F.coalesce(bid_entered(), F.lit(False))
    exclusive_win = is_won & ~is_bid
    out = {
        "rawReq": _flag((mode == 1) & (node >= 1)),
        "effReq": _flag((mode == 1) & (node >= 2)),
        "adReq": _flag((mode == 1) & (node == 3)),
        "rtbReq": _flag(is_bid),
        "winReq": _flag(exclusive_win if win_rule == "exclusive" else is_won),
        "adShow": _flag((mode == 2) & effective),
        "adClick": _flag((mode == 3) & effective),
        "adCost": _money(is_won, "winprice"),
        "adPayment": _money(is_won, "adpayment"),
    }
    if both_win_rules:
        out["winReqExclusive"] = _flag(exclusive_win)
    return out


def with_contributions(df: DataFrame, win_rule: str = "independent") -> DataFrame:
    """Add one ``kpi_<measure>`` column per measure."""
    return df.withColumns({PREFIX + k: v for k, v in contributions(win_rule).items()})


def sums() -> list[Column]:
    """Aggregates turning ``kpi_`` contributions into report columns."""
    counts = [F.sum(PREFIX + k).cast("long").alias(k) for k in KPI_COUNTS]
    money = [F.coalesce(F.sum(PREFIX + k), F.lit(0.0)).alias(k) for k in KPI_MONEY]
    return counts + money


def kpi_report(df: DataFrame, keys: list[str | Column], win_rule: str = "independent") -> DataFrame:
    """Nine measures per group of ``keys`` in one pass, with map-side partial sums."""
    return with_contributions(df, win_rule).groupBy(*keys).agg(*sums())


__all__ = ["KPI_NAMES", "WIN_RULES", "contributions", "kpi_report", "sums", "with_contributions", "won"]
