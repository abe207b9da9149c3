WITH RECURSIVE ided_log AS (SELECT l.*, coalesce(CASE WHEN coalesce(l.imei, '') <> '' THEN 'IM:' || l.imei END, CASE WHEN coalesce(l.idfa, '') <> '' THEN 'ID:' || l.idfa END, CASE WHEN coalesce(l.mac, '') <> '' THEN 'MC:' || l.mac END, CASE WHEN coalesce(l.androidid, '') <> '' THEN 'AD:' || l.androidid END, CASE WHEN coalesce(l.openudid, '') <> '' THEN 'OU:' || l.openudid END, CASE WHEN coalesce(l.imeimd5, '') <> '' THEN 'IMM:' || l.imeimd5 END, CASE WHEN coalesce(l.idfamd5, '') <> '' THEN 'IDM:' || l.idfamd5 END, CASE WHEN coalesce(l.macmd5, '') <> '' THEN 'MCM:' || l.macmd5 END, CASE WHEN coalesce(l.androididmd5, '') <> '' THEN 'ADM:' || l.androididmd5 END, CASE WHEN coalesce(l.openudidmd5, '') <> '' THEN 'OUM:' || l.openudidmd5 END, CASE WHEN coalesce(l.imeisha1, '') <> '' THEN 'IMS:' || l.imeisha1 END, CASE WHEN coalesce(l.idfasha1, '') <> '' THEN 'IDS:' || l.idfasha1 END, CASE WHEN coalesce(l.macsha1, '') <> '' THEN 'MCS:' || l.macsha1 END, CASE WHEN coalesce(l.androididsha1, '') <> '' THEN 'ADS:' || l.androididsha1 END, CASE WHEN coalesce(l.openudidsha1, '') <> '' THEN 'OUS:' || l.openudidsha1 END) AS user_id FROM ad_log l WHERE coalesce(l.imei, '') <> '' OR coalesce(l.idfa, '') <> '' OR coalesce(l.mac, '') <> '' OR coalesce(l.androidid, '') <> '' OR coalesce(l.openudid, '') <> '' OR coalesce(l.imeimd5, '') <> '' OR coalesce(l.idfamd5, '') <> '' OR coalesce(l.macmd5, '') <> '' OR coalesce(l.androididmd5, '') <> '' OR coalesce(l.openudidmd5, '') <> '' OR coalesce(l.imeisha1, '') <> '' OR coalesce(l.idfasha1, '') <> '' OR coalesce(l.macsha1, '') <> '' OR coalesce(l.androididsha1, '') <> '' OR coalesce(l.openudidsha1, '') <> ''), app_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), app_kept AS (
  SELECT line_no, f[5] AS appid, f[2] AS appname FROM app_lines WHERE len(f) >= 5
), app_dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM app_kept GROUP BY appid
), stop AS (SELECT DISTINCT value AS word FROM stopword_lines), boxed AS (
  SELECT l.*, TRY_CAST(trim(l.long) AS DOUBLE) AS lon_value, TRY_CAST(trim(l.lat) AS DOUBLE) AS lat_value
  FROM ided_log l
  WHERE regexp_full_match(coalesce(l.long, ''), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND regexp_full_match(coalesce(l.lat, ''), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
), in_box AS (
  SELECT * FROM boxed WHERE lon_value BETWEEN 73 AND 136 AND lat_value BETWEEN 3 AND 54
), cells AS (
  SELECT *, (q.gx << 1) | q.gy AS code FROM (
    SELECT b.*,
      (((((((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) | ((((((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) << 1)) & 6148914691236517205) AS gx, (((((((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) | ((((((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) << 1)) & 6148914691236517205) AS gy
    FROM (SELECT *, least(floor((lon_value + 180.0) / 360.0 * 1048576.0), 1048575)::BIGINT AS x,
                    least(floor((lat_value + 90.0) / 180.0 * 1048576.0), 1048575)::BIGINT AS y FROM in_box) b
  ) q
), geo AS (
  SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 35) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 30) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 25) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 20) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 15) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 10) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 5) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 0) & 31) + 1)::INTEGER, 1) AS geo_hash_code FROM cells
), bt AS (
  SELECT g.user_id AS sessionid, regexp_replace(b.business, ';+$', '') AS s
  FROM geo g JOIN business_areas b ON g.geo_hash_code = b.geo_hash_code
), bt_tags AS (
  SELECT sessionid, 'BT' || unnest(string_split(s, ';')) AS tag FROM bt WHERE s <> ''
),
kw_pieces AS (
  SELECT user_id, unnest(string_split(keywords, '|')) AS w FROM ided_log WHERE keywords IS NOT NULL
), kw AS (
  SELECT user_id, 'K' || w AS tag FROM kw_pieces
  WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
),
alltags AS (
  SELECT user_id, tag FROM (SELECT user_id, CASE WHEN adspacetype <= 9 THEN 'LC0' || adspacetype ELSE 'LC' || adspacetype END AS tag FROM ided_log WHERE adspacetype > 0) UNION ALL SELECT user_id, tag FROM (SELECT user_id, 'CN' || adplatformproviderid AS tag FROM ided_log WHERE adplatformproviderid <> 0) UNION ALL SELECT user_id, tag FROM (SELECT user_id, 'ZP' || provincename AS tag FROM ided_log WHERE coalesce(provincename, '') <> ''
UNION ALL
SELECT user_id, 'ZC' || cityname AS tag FROM ided_log WHERE coalesce(cityname, '') <> '') UNION ALL SELECT user_id, tag FROM (SELECT user_id, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag FROM ided_log) UNION ALL SELECT user_id, tag FROM (SELECT user_id, CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS tag FROM ided_log) UNION ALL SELECT user_id, tag FROM (SELECT user_id, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag FROM ided_log)
  UNION ALL SELECT user_id, tag FROM (SELECT l.user_id, 'APP' || coalesce(nullif(l.appname, ''), d.appname, l.appid) AS tag FROM ided_log l LEFT JOIN app_dict d ON l.appid = d.appid WHERE (coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> ''))
  UNION ALL SELECT user_id, tag FROM kw
  UNION ALL SELECT sessionid AS user_id, tag FROM bt_tags
), device_profiles AS (
  SELECT user_id, tag, count(*)::BIGINT AS weight FROM alltags GROUP BY user_id, tag
), ided AS (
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
), person_profiles AS (
  SELECT person_id, 'id' AS kind, id AS tag, 0::BIGINT AS weight FROM components
  UNION ALL
  SELECT c.person_id, 'tag', d.tag, sum(d.weight)::BIGINT FROM device_profiles d JOIN components c ON d.user_id = c.id GROUP BY c.person_id, d.tag
)
SELECT person_id, sum(weight)::BIGINT AS weight FROM person_profiles
WHERE kind = 'tag' AND tag IN ('D00010001', 'D00020001') AND weight >= 1
GROUP BY person_id HAVING count(DISTINCT tag) = 2
