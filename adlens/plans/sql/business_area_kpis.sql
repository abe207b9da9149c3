WITH boxed AS (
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
), labelled AS (
  SELECT DISTINCT g.*, unnest(string_split(b.business, ';')) AS business_label, g.sessionid AS _s
  FROM (SELECT *, row_number() OVER () AS _row FROM geo) g JOIN business_areas b ON g.geo_hash_code = b.geo_hash_code
)
SELECT l.business_label,
  count_if(l.requestmode = 1 AND l.processnode >= 1)::BIGINT AS rawReq,
  count_if(l.requestmode = 1 AND l.processnode >= 2)::BIGINT AS effReq,
  count_if(l.requestmode = 1 AND l.processnode = 3)::BIGINT AS adReq,
  count_if(l.iseffective = 1 AND l.isbilling = 1 AND l.isbid = 1 AND l.adorderid <> 0)::BIGINT AS rtbReq,
  count_if(l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1)::BIGINT AS winReq,
  count_if(l.requestmode = 2 AND l.iseffective = 1)::BIGINT AS adShow,
  count_if(l.requestmode = 3 AND l.iseffective = 1)::BIGINT AS adClick,
  coalesce(sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.winprice / 1000.0 ELSE 0.0 END), 0.0)::DOUBLE AS adCost,
  coalesce(sum(CASE WHEN l.iseffective = 1 AND l.isbilling = 1 AND l.iswin = 1 THEN l.adpayment / 1000.0 ELSE 0.0 END), 0.0)::DOUBLE AS adPayment
FROM labelled l WHERE l.business_label <> '' GROUP BY l.business_label
