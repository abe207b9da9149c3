WITH boxed AS (
  SELECT l.*, TRY_CAST(trim(l.long) AS DOUBLE) AS lon_value, TRY_CAST(trim(l.lat) AS DOUBLE) AS lat_value
  FROM ad_log l
  WHERE regexp_full_match(coalesce(l.long, ''), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') AND regexp_full_match(coalesce(l.lat, ''), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
), in_box AS (
  SELECT * FROM boxed WHERE lon_value BETWEEN 73 AND 136 AND lat_value BETWEEN 3 AND 54
), worklist AS (SELECT DISTINCT long, lat FROM in_box), resp AS (
  SELECT long, lat, body, replace(body, 'renderReverse&&renderReverse(', '') AS u
  FROM geo_responses WHERE http_status = 200 AND body IS NOT NULL
), unwrapped AS (
  SELECT long, lat, CASE WHEN starts_with(body, '{') THEN u ELSE u[1:length(u) - 1] END AS v FROM resp
), parsed AS (
  SELECT long, lat, v::JSON AS j FROM unwrapped WHERE json_valid(v)
), fields AS (
  SELECT long, lat, TRY_CAST(json_extract(j, '$.status') AS INTEGER) AS status,
         json_extract_string(j, '$.result.business') AS business,
         json_extract_string(j, '$.result.pois[*].tag') AS tags
  FROM parsed WHERE json_type(json_extract(j, '$.status')) IN ('BIGINT', 'UBIGINT')
), labels AS (
  SELECT long, lat,
    CASE WHEN coalesce(business, '') <> '' THEN replace(business, ',', ';')
         ELSE array_to_string(list_sort(list_distinct(list_filter(coalesce(tags, []), lambda t: t IS NOT NULL AND t <> ''))), ';') END AS business
  FROM fields WHERE status = 0
), geocoder_labels AS (
  SELECT long, lat, business FROM labels WHERE business IS NOT NULL AND business <> ''
), pts AS (
  SELECT w.long, w.lat, gl.business, TRY_CAST(trim(w.long) AS DOUBLE) AS lon_value, TRY_CAST(trim(w.lat) AS DOUBLE) AS lat_value
  FROM worklist w JOIN geocoder_labels gl ON w.long = gl.long AND w.lat = gl.lat
), cells AS (
  SELECT *, (q.gx << 1) | q.gy AS code FROM (
    SELECT b.*,
      (((((((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) | ((((((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.x) | ((b.x) << 16)) & 281470681808895)) | (((((b.x) | ((b.x) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) << 1)) & 6148914691236517205) AS gx, (((((((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) | ((((((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) | (((((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) | ((((((((b.y) | ((b.y) << 16)) & 281470681808895)) | (((((b.y) | ((b.y) << 16)) & 281470681808895)) << 8)) & 71777214294589695)) << 4)) & 1085102592571150095)) << 2)) & 3689348814741910323)) << 1)) & 6148914691236517205) AS gy
    FROM (SELECT *, least(floor((lon_value + 180.0) / 360.0 * 1048576.0), 1048575)::BIGINT AS x,
                    least(floor((lat_value + 90.0) / 180.0 * 1048576.0), 1048575)::BIGINT AS y FROM pts) b
  ) q
), geo AS (
  SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 35) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 30) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 25) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 20) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 15) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 10) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 5) & 31) + 1)::INTEGER, 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', (((code >> 0) & 31) + 1)::INTEGER, 1) AS geo_hash_code FROM cells
), new_cells AS (
  SELECT geo_hash_code, max(business) AS business FROM geo GROUP BY geo_hash_code
)
SELECT geo_hash_code, business FROM business_areas WHERE geo_hash_code NOT IN (SELECT geo_hash_code FROM new_cells)
UNION ALL SELECT geo_hash_code, business FROM new_cells
