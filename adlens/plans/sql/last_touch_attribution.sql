WITH events AS (
  SELECT sessionid, requestmode, iseffective, replace(requestdate, '/', '-') AS event_at,
         coalesce(
           CASE WHEN coalesce(imei, '') <> '' THEN 'IM:' || imei END, CASE WHEN coalesce(idfa, '') <> '' THEN 'ID:' || idfa END,
           CASE WHEN coalesce(mac, '') <> '' THEN 'MC:' || mac END, CASE WHEN coalesce(androidid, '') <> '' THEN 'AD:' || androidid END,
           CASE WHEN coalesce(openudid, '') <> '' THEN 'OU:' || openudid END, CASE WHEN coalesce(imeimd5, '') <> '' THEN 'IMM:' || imeimd5 END,
           CASE WHEN coalesce(idfamd5, '') <> '' THEN 'IDM:' || idfamd5 END, CASE WHEN coalesce(macmd5, '') <> '' THEN 'MCM:' || macmd5 END,
           CASE WHEN coalesce(androididmd5, '') <> '' THEN 'ADM:' || androididmd5 END, CASE WHEN coalesce(openudidmd5, '') <> '' THEN 'OUM:' || openudidmd5 END,
           CASE WHEN coalesce(imeisha1, '') <> '' THEN 'IMS:' || imeisha1 END, CASE WHEN coalesce(idfasha1, '') <> '' THEN 'IDS:' || idfasha1 END,
           CASE WHEN coalesce(macsha1, '') <> '' THEN 'MCS:' || macsha1 END, CASE WHEN coalesce(androididsha1, '') <> '' THEN 'ADS:' || androididsha1 END,
           CASE WHEN coalesce(openudidsha1, '') <> '' THEN 'OUS:' || openudidsha1 END) AS user_id
  FROM ad_log
), timed AS (
  SELECT * FROM events
  WHERE user_id IS NOT NULL AND regexp_full_match(event_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_cast(event_at AS TIMESTAMP) IS NOT NULL
), clicks AS (
  SELECT DISTINCT sessionid, user_id, event_at FROM timed WHERE requestmode = 3 AND iseffective = 1
), shown AS (
  SELECT user_id, event_at, max(sessionid) AS sessionid FROM timed WHERE requestmode = 2 AND iseffective = 1 GROUP BY ALL
)
SELECT c.sessionid, c.user_id, c.event_at AS clicked_at, s.sessionid AS shown_sessionid, s.event_at AS shown_at
FROM clicks c ASOF LEFT JOIN shown s ON c.user_id = s.user_id AND c.event_at >= s.event_at
