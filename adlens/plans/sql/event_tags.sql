WITH app_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), app_kept AS (
  SELECT line_no, f[5] AS appid, f[2] AS appname FROM app_lines WHERE len(f) >= 5
), app_dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM app_kept GROUP BY appid
), stop AS (SELECT DISTINCT value AS word FROM stopword_lines), kw_pieces AS (
  SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM ad_log WHERE keywords IS NOT NULL
), kw AS (
  SELECT sessionid, 'K' || w AS tag FROM kw_pieces
  WHERE (length(w) + length(regexp_replace(w, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND w NOT IN (SELECT word FROM stop)
), boxed AS (
  SELECT l.*, TRY_CAST(trim(l.long) AS DOUBLE) AS lon_value, TRY_CAST(trim(l.lat) AS DOUBLE) AS lat_value
  FROM ad_log l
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
  SELECT g.sessionid, regexp_replace(b.business, ';+$', '') AS s
  FROM geo g JOIN business_areas b ON g.geo_hash_code = b.geo_hash_code
), bt_tags AS (
  SELECT sessionid, 'BT' || unnest(string_split(s, ';')) AS tag FROM bt WHERE s <> ''
)
SELECT sessionid, CASE WHEN adspacetype <= 9 THEN 'LC0' || adspacetype ELSE 'LC' || adspacetype END AS tag FROM ad_log WHERE adspacetype > 0 UNION ALL SELECT sessionid, 'CN' || adplatformproviderid AS tag FROM ad_log WHERE adplatformproviderid <> 0 UNION ALL SELECT sessionid, 'ZP' || provincename AS tag FROM ad_log WHERE coalesce(provincename, '') <> ''
UNION ALL
SELECT sessionid, 'ZC' || cityname AS tag FROM ad_log WHERE coalesce(cityname, '') <> '' UNION ALL SELECT sessionid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END AS tag FROM ad_log UNION ALL SELECT sessionid, CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END AS tag FROM ad_log UNION ALL SELECT sessionid, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END AS tag FROM ad_log
UNION ALL SELECT l.sessionid, 'APP' || coalesce(nullif(l.appname, ''), d.appname, l.appid) AS tag FROM ad_log l LEFT JOIN app_dict d ON l.appid = d.appid WHERE (coalesce(l.appid, '') <> '' OR coalesce(l.appname, '') <> '')
UNION ALL SELECT sessionid, tag FROM kw
UNION ALL SELECT sessionid, tag FROM bt_tags
