WITH app_lines AS (
  SELECT line_no, string_split(value, chr(9)) AS f FROM app_dict_lines
), app_kept AS (
  SELECT line_no, f[5] AS appid, f[2] AS appname FROM app_lines WHERE len(f) >= 5
), app_dict AS (
  SELECT appid, arg_max(appname, line_no) AS appname FROM app_kept GROUP BY appid
)
SELECT appid, appname FROM app_dict
