WITH RECURSIVE ided AS (
  SELECT l.sessionid, list_filter([CASE WHEN coalesce(l.imei, '') <> '' THEN 'IM:' || l.imei END, CASE WHEN coalesce(l.idfa, '') <> '' THEN 'ID:' || l.idfa END, CASE WHEN coalesce(l.mac, '') <> '' THEN 'MC:' || l.mac END, CASE WHEN coalesce(l.androidid, '') <> '' THEN 'AD:' || l.androidid END, CASE WHEN coalesce(l.openudid, '') <> '' THEN 'OU:' || l.openudid END, CASE WHEN coalesce(l.imeimd5, '') <> '' THEN 'IMM:' || l.imeimd5 END, CASE WHEN coalesce(l.idfamd5, '') <> '' THEN 'IDM:' || l.idfamd5 END, CASE WHEN coalesce(l.macmd5, '') <> '' THEN 'MCM:' || l.macmd5 END, CASE WHEN coalesce(l.androididmd5, '') <> '' THEN 'ADM:' || l.androididmd5 END, CASE WHEN coalesce(l.openudidmd5, '') <> '' THEN 'OUM:' || l.openudidmd5 END, CASE WHEN coalesce(l.imeisha1, '') <> '' THEN 'IMS:' || l.imeisha1 END, CASE WHEN coalesce(l.idfasha1, '') <> '' THEN 'IDS:' || l.idfasha1 END, CASE WHEN coalesce(l.macsha1, '') <> '' THEN 'MCS:' || l.macsha1 END, CASE WHEN coalesce(l.androididsha1, '') <> '' THEN 'ADS:' || l.androididsha1 END, CASE WHEN coalesce(l.openudidsha1, '') <> '' THEN 'OUS:' || l.openudidsha1 END], lambda x: x IS NOT NULL) AS ids, coalesce(CASE WHEN coalesce(l.imei, '') <> '' THEN 'IM:' || l.imei END, CASE WHEN coalesce(l.idfa, '') <> '' THEN 'ID:' || l.idfa END, CASE WHEN coalesce(l.mac, '') <> '' THEN 'MC:' || l.mac END, CASE WHEN coalesce(l.androidid, '') <> '' THEN 'AD:' || l.androidid END, CASE WHEN coalesce(l.openudid, '') <> '' THEN 'OU:' || l.openudid END, CASE WHEN coalesce(l.imeimd5, '') <> '' THEN 'IMM:' || l.imeimd5 END, CASE WHEN coalesce(l.idfamd5, '') <> '' THEN 'IDM:' || l.idfamd5 END, CASE WHEN coalesce(l.macmd5, '') <> '' THEN 'MCM:' || l.macmd5 END, CASE WHEN coalesce(l.androididmd5, '') <> '' THEN 'ADM:' || l.androididmd5 END, CASE WHEN coalesce(l.openudidmd5, '') <> '' THEN 'OUM:' || l.openudidmd5 END, CASE WHEN coalesce(l.imeisha1, '') <> '' THEN 'IMS:' || l.imeisha1 END, CASE WHEN coalesce(l.idfasha1, '') <> '' THEN 'IDS:' || l.idfasha1 END, CASE WHEN coalesce(l.macsha1, '') <> '' THEN 'MCS:' || l.macsha1 END, CASE WHEN coalesce(l.androididsha1, '') <> '' THEN 'ADS:' || l.androididsha1 END, CASE WHEN coalesce(l.openudidsha1, '') <> '' THEN 'OUS:' || l.openudidsha1 END) AS user_id FROM ad_log l WHERE coalesce(l.imei, '') <> '' OR coalesce(l.idfa, '') <> '' OR coalesce(l.mac, '') <> '' OR coalesce(l.androidid, '') <> '' OR coalesce(l.openudid, '') <> '' OR coalesce(l.imeimd5, '') <> '' OR coalesce(l.idfamd5, '') <> '' OR coalesce(l.macmd5, '') <> '' OR coalesce(l.androididmd5, '') <> '' OR coalesce(l.openudidmd5, '') <> '' OR coalesce(l.imeisha1, '') <> '' OR coalesce(l.idfasha1, '') <> '' OR coalesce(l.macsha1, '') <> '' OR coalesce(l.androididsha1, '') <> '' OR coalesce(l.openudidsha1, '') <> ''
), verts AS (
  SELECT DISTINCT unnest(ids) AS id FROM ided
), edges AS (
  SELECT DISTINCT ids[1] AS src, unnest(ids[2:]) AS dst FROM ided
), und AS (
  SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges
), reach(id, c) AS (
  SELECT id, id FROM verts
  UNION
  SELECT und.b, reach.c FROM reach JOIN und ON reach.id = und.a
), components AS (
  SELECT id, min(c) AS person_id FROM reach GROUP BY id
)
SELECT i.sessionid, i.user_id, c.person_id FROM ided i JOIN components c ON i.user_id = c.id
