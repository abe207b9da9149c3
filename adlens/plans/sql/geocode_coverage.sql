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
)
SELECT count(*)::BIGINT AS points,
  count_if(EXISTS (SELECT 1 FROM geo_responses r WHERE r.long = w.long AND r.lat = w.lat))::BIGINT AS answered,
  count_if(EXISTS (SELECT 1 FROM geocoder_labels g WHERE g.long = w.long AND g.lat = w.lat))::BIGINT AS labelled
FROM worklist w
