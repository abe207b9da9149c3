"""KPI reports and other grouped summaries of the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.kpi import PREFIX, contributions, kpi_report, sums, with_contributions
from adlens.schema import KPI_NAMES
from adlens.operators.apps import events_with_app_names, resolve_app_name
from adlens.operators.filters import filter_has_app, has_app
from adlens.operators.geo import business_labels, event_business
from adlens.session import checkpoint_root

REGION = ["provincename", "cityname"]


def region_counts(log: DataFrame) -> DataFrame:
    """Events per province and city; '' is a group like any other."""
    return log.groupBy(*REGION).agg(F.count("*").alias("ct"))


def area_kpis(log: DataFrame, win_rule: str = "independent") -> DataFrame:
    """Nine KPIs per province and city."""
    return kpi_report(log, REGION, win_rule)


def media_kpis(log: DataFrame, app_dictionary: DataFrame, strict: bool = False,
               win_rule: str | None = None) -> DataFrame:
    """Nine KPIs per resolved app name.

    The catalogue variant falls back to the catalogue name, then to the id,
    and counts wins exclusively; the strict variant resolves through the
    published store only, groups unknown apps under NULL and counts wins
    independently.
    """
    rule = win_rule or ("independent" if strict else "exclusive")
    named = resolve_app_name(filter_has_app(log), app_dictionary, strict=strict)
    return kpi_report(named.withColumnRenamed("appname", "_logged_name"), [F.col("resolved_name").alias("appname")], rule)


def media_kpis_by_region(log: DataFrame, app_dictionary: DataFrame) -> DataFrame:
    """Nine KPIs (independent rule) per province, city and resolved app name."""
    named = events_with_app_names(log, app_dictionary).withColumnRenamed("appname", "_logged_name")
    return kpi_report(named, [*REGION, F.col("resolved_name").alias("appname")])


def channel_kpis(log: DataFrame) -> DataFrame:
    """Nine KPIs per ad platform provider id."""
    return kpi_report(log, ["adplatformproviderid"])


def request_day():
    """The request day: first 10 characters of ``requestdate`` with '/' read as '-'."""
    return F.translate(F.substring(F.col("requestdate"), 1, 10), "/", "-")


def kpi_cube(log: DataFrame, app_dictionary: DataFrame) -> DataFrame:
    """Nine KPIs for every combination of region, app and channel, with all subtotals.

    A column that a row sums over is NULL. Events are summed per full
    combination first, so only those sums are repeated for the subtotals.
    """
    app = F.when(has_app(), F.col("resolved_name")).otherwise(F.lit(""))
    named = resolve_app_name(log, app_dictionary).withColumn("_app", app).drop("appname")
    full = [*REGION, "appname", "adplatformproviderid"]
    sums_per_group = with_contributions(named.withColumnRenamed("_app", "appname")).groupBy(*full).agg(
        *[F.sum(PREFIX + k).alias(PREFIX + k) for k in KPI_NAMES])
    subsets = [region + app + channel for region in ([], REGION) for app in ([], ["appname"])
               for channel in ([], ["adplatformproviderid"])]
    return sums_per_group.groupingSets(subsets, *full).agg(*sums())


def daily_kpis(log: DataFrame) -> DataFrame:
    """Nine KPIs per request day; late events count on the day they happened."""
    return kpi_report(log, [request_day().alias("day")])


def request_hour():
    """The request hour: the request day plus the two hour digits ('' when the stamp is too short)."""
    stamp = F.col("requestdate")
    return F.when(F.length(stamp) >= 13,
                  F.concat(request_day(), F.lit(" "), F.substring(stamp, 12, 2))).otherwise(F.lit(""))


def hourly_kpis(log: DataFrame) -> DataFrame:
    """Nine KPIs per request hour ('yyyy-MM-dd HH'); late events count in the hour they happened."""
    return kpi_report(log, [request_hour().alias("hour")])


def device_kpis(log: DataFrame) -> DataFrame:
    """Nine KPIs per device class: operating-system, network and carrier codes, as the tags assign them."""
    from adlens.operators.tags import carrier_tag, network_tag, os_tag
    return kpi_report(log, [os_tag().alias("os"), network_tag().alias("network"), carrier_tag().alias("carrier")])


def business_area_kpis(log: DataFrame, business_areas: DataFrame) -> DataFrame:
    """Nine KPIs per business-area label of each in-box event's cell."""
    located = event_business(log, business_areas).where(F.col("business").isNotNull())
    labelled = located.withColumn("business_label", F.explode(business_labels()))
    return kpi_report(labelled, ["business_label"])


def person_kpis(identified: DataFrame, components: DataFrame) -> DataFrame:
    """Nine KPIs per resolved person.

    ``identified`` carries each event's primary ``user_id``; ``components``
    maps ids to ``person_id``. The measures are sums, so they are first
    summed per user id (map-side, whatever the skew of placeholder ids) and
    only those partial sums are joined to the components and summed again.
    """
    per_user = with_contributions(identified).groupBy("user_id").agg(
        *[F.sum(PREFIX + k).alias(PREFIX + k) for k in KPI_NAMES])
    per_person = per_user.join(components.withColumnRenamed("id", "user_id"), "user_id")
    return per_person.groupBy("person_id").agg(*sums())


def event_kpis(log: DataFrame) -> DataFrame:
    """Each event's contribution to each KPI under both win rules."""
    cols = contributions("independent", both_win_rules=True)
    order = ["rawReq", "effReq", "adReq", "rtbReq", "winReq", "winReqExclusive", "adShow", "adClick",
             "adCost", "adPayment"]
    return log.select("sessionid", *[cols[k].alias(k) for k in order])


def bid_win_stats(log: DataFrame) -> DataFrame:
    """Per app id: bids, wins, win rate and average bid and win prices (thousandths)."""
    bids = log.where((F.col("isbid") == 1) & F.col("appid").isNotNull() & (F.col("appid") != ""))
    won = F.col("iswin") == 1
    return (bids.groupBy("appid")
            .agg(F.count("*").alias("bids"), F.count_if(won).alias("wins"),
                 F.avg("bidprice").alias("avg_bidprice"),
                 F.avg(F.when(won, F.col("winprice"))).alias("avg_winprice"))
            .select("appid", "bids", "wins", (F.col("wins") / F.col("bids")).alias("win_rate"),
                    "avg_bidprice", "avg_winprice"))


def bid_landscape(log: DataFrame) -> DataFrame:
    """Per ad slot type and winning price, the share of auctions that a bid of that price would win.

    A lost bid only tells that the price was above it, so shares are
    product-limit (Kaplan-Meier) estimates over won and lost bids. Bids are
    counted per price first: a slot type has one row per price, not per bid.
    """
    won_bid = F.coalesce(F.col("iswin") == 1, F.lit(False))
    known = F.when(won_bid, F.col("winprice")).otherwise(F.col("bidprice"))
    per_price = log.where("isbid = 1").groupBy("adspacetype", known.alias("price")).agg(
        F.count_if(won_bid).alias("wins"), F.count("*").alias("bids"))
    by_slot = Window.partitionBy("adspacetype")
    at_risk = per_price.withColumn("at_risk", F.sum("bids").over(by_slot.orderBy(F.col("price").desc())))
    # Only the highest price can win all bids at risk; its share is 1, and the logarithm of 0 is NULL.
    all_lost = F.exp(F.sum(F.log(1 - F.col("wins") / F.col("at_risk"))).over(by_slot.orderBy("price")))
    share = F.when(F.col("wins") == F.col("at_risk"), 1.0).otherwise(1 - all_lost)
    return (at_risk.withColumn("win_share", share).where("wins > 0")
            .select("adspacetype", "price", "wins", "at_risk", "win_share"))


def media_plan(reached: DataFrame, apps: int = 10) -> DataFrame:
    """The apps that together reach the most devices, taken one at a time by what each adds.

    ``reached`` has ``(appname, user_id)`` rows. Every step counts the devices
    that no earlier step reached and takes the app with most of them, so only
    one row a step comes to the driver. The plan ends early when no app adds any.
    """
    spark = reached.sparkSession
    checkpoint_root(spark)
    pairs = reached.select("appname", "user_id").distinct().checkpoint()
    left, steps, total = pairs, [], 0
    for step in range(1, apps + 1):
        best = (left.groupBy("appname").agg(F.count("*").alias("n"))
                .orderBy(F.col("n").desc(), F.col("appname").asc()).first())
        if best is None:
            break
        total += best.n
        steps.append((step, best.appname, best.n, total))
        left = left.join(left.where(F.col("appname") == best.appname).select("user_id"), "user_id", "left_anti").checkpoint()
    plan = spark.createDataFrame(steps, "step int, appname string, new_devices long, reached long")
    devices = pairs.groupBy("appname").agg(F.count("*").alias("devices"))
    return plan.join(devices, "appname").select("step", "appname", "devices", "new_devices", "reached")


def top_apps_by_spend(log: DataFrame, app_dictionary: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` apps with the highest ad spend per province, ties by app name."""
    named = events_with_app_names(log, app_dictionary)
    won = (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)
    spend = (named.groupBy("provincename", F.col("resolved_name").alias("appname"))
             .agg((F.sum(F.when(won, F.col("adpayment")).otherwise(0.0)) / 1000).alias("adPayment"))
             .where(F.col("adPayment") > 0))
    w = Window.partitionBy("provincename").orderBy(F.col("adPayment").desc(), F.col("appname").asc())
    return (spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("provincename", F.col("rank").cast("int"), "appname", "adPayment"))


def conditional_sums(rows: DataFrame, keys: list[str | Column], measures: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Measures of your own per group: each sums its value over the rows that meet its condition.

    ``measures`` maps a name to (condition, value). Other rows, and a NULL
    condition or value, add 0, so groups without any such row stay with 0.
    """
    return rows.groupBy(*keys).agg(*(F.sum(F.coalesce(F.when(condition, value.cast("double")), F.lit(0.0))).alias(name)
                                     for name, (condition, value) in measures.items()))
