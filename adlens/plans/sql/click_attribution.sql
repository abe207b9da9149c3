WITH shown AS (
  SELECT * FROM ad_impressions
  QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY shown_ms, adorderid, adcreativeid, adpayment, imei, idfa,
                             mac, androidid, openudid) = 1
), followed AS (
  SELECT s.sessionid, count(DISTINCT c.clicked_ms) AS n
  FROM shown s JOIN ad_clicks c ON c.sessionid = s.sessionid AND c.clicked_ms >= s.shown_ms
  GROUP BY s.sessionid
)
SELECT adcreativeid, count(*)::BIGINT AS impressions, count(n)::BIGINT AS clicked, coalesce(sum(n), 0)::BIGINT AS clicks,
       count(n) / count(*) AS click_rate, sum(adpayment) / 1000 AS "adPayment"
FROM shown LEFT JOIN followed USING (sessionid)
GROUP BY adcreativeid
