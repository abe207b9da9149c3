WITH bids AS (
  SELECT adspacetype, coalesce(iswin = 1, false) AS won, CASE WHEN iswin = 1 THEN winprice ELSE bidprice END AS price
  FROM ad_log WHERE isbid = 1
), prices AS (
  SELECT adspacetype, price, count(*) AS wins FROM bids WHERE won GROUP BY ALL
), risk AS (
  SELECT p.adspacetype, p.price, p.wins, count(*) AS at_risk
  FROM prices p JOIN bids b ON b.adspacetype = p.adspacetype AND b.price >= p.price
  GROUP BY ALL
)
SELECT adspacetype, price, wins, at_risk,
       1 - product(1 - wins / at_risk) OVER (PARTITION BY adspacetype ORDER BY price) AS win_share
FROM risk
