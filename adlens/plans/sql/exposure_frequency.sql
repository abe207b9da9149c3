WITH shown AS (
  SELECT * FROM ad_impressions
  QUALIFY row_number() OVER (PARTITION BY sessionid ORDER BY shown_ms, adorderid, adcreativeid, adpayment, imei, idfa,
                             mac, androidid, openudid) = 1
), followed AS (
  SELECT s.sessionid, count(DISTINCT c.clicked_ms) AS n
  FROM shown s JOIN ad_clicks c ON c.sessionid = s.sessionid AND c.clicked_ms >= s.shown_ms
  GROUP BY s.sessionid
), numbered AS (
  SELECT adorderid, n, row_number() OVER (PARTITION BY adorderid, device ORDER BY shown_ms, sessionid) AS exposure
  FROM (
    SELECT *, CASE WHEN imei <> '' THEN 'IM:' || imei WHEN idfa <> '' THEN 'ID:' || idfa WHEN mac <> '' THEN 'MC:' || mac
                   WHEN androidid <> '' THEN 'AD:' || androidid WHEN openudid <> '' THEN 'OU:' || openudid END AS device
    FROM shown LEFT JOIN followed USING (sessionid)
  ) WHERE device IS NOT NULL
)
SELECT adorderid, exposure::BIGINT AS exposure, count(*)::BIGINT AS impressions, count(n)::BIGINT AS clicked
FROM numbered GROUP BY adorderid, exposure
