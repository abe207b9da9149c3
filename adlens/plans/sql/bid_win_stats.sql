SELECT appid, count(*)::BIGINT AS bids, count_if(iswin = 1)::BIGINT AS wins,
  count_if(iswin = 1) / count(*) AS win_rate, avg(bidprice) AS avg_bidprice,
  avg(CASE WHEN iswin = 1 THEN winprice END) AS avg_winprice
FROM ad_log WHERE isbid = 1 AND coalesce(appid, '') <> '' GROUP BY appid
