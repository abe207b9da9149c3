SELECT sessionid, CASE WHEN adspacetype <= 9 THEN 'LC0' || adspacetype ELSE 'LC' || adspacetype END AS tag FROM ad_log WHERE adspacetype > 0
