WITH kept AS (SELECT string_split(value, ',') AS f FROM log_lines WHERE len(string_split(value, ',')) >= 85)
SELECT 'advertisersid' AS column_name, count_if(f[2] <> '' AND NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adorderid' AS column_name, count_if(f[3] <> '' AND NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adcreativeid' AS column_name, count_if(f[4] <> '' AND NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adplatformproviderid' AS column_name, count_if(f[5] <> '' AND NOT (regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'putinmodeltype' AS column_name, count_if(f[8] <> '' AND NOT (regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'requestmode' AS column_name, count_if(f[9] <> '' AND NOT (regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adprice' AS column_name, count_if(f[10] <> '' AND NOT regexp_full_match(regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adppprice' AS column_name, count_if(f[11] <> '' AND NOT regexp_full_match(regexp_replace(f[11], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'client' AS column_name, count_if(f[18] <> '' AND NOT (regexp_full_match(f[18], '[+-]?[0-9]+') AND TRY_CAST(f[18] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'pw' AS column_name, count_if(f[21] <> '' AND NOT (regexp_full_match(f[21], '[+-]?[0-9]+') AND TRY_CAST(f[21] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'ph' AS column_name, count_if(f[22] <> '' AND NOT (regexp_full_match(f[22], '[+-]?[0-9]+') AND TRY_CAST(f[22] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'ispid' AS column_name, count_if(f[27] <> '' AND NOT (regexp_full_match(f[27], '[+-]?[0-9]+') AND TRY_CAST(f[27] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'networkmannerid' AS column_name, count_if(f[29] <> '' AND NOT (regexp_full_match(f[29], '[+-]?[0-9]+') AND TRY_CAST(f[29] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'iseffective' AS column_name, count_if(f[31] <> '' AND NOT (regexp_full_match(f[31], '[+-]?[0-9]+') AND TRY_CAST(f[31] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'isbilling' AS column_name, count_if(f[32] <> '' AND NOT (regexp_full_match(f[32], '[+-]?[0-9]+') AND TRY_CAST(f[32] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adspacetype' AS column_name, count_if(f[33] <> '' AND NOT (regexp_full_match(f[33], '[+-]?[0-9]+') AND TRY_CAST(f[33] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'devicetype' AS column_name, count_if(f[35] <> '' AND NOT (regexp_full_match(f[35], '[+-]?[0-9]+') AND TRY_CAST(f[35] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'processnode' AS column_name, count_if(f[36] <> '' AND NOT (regexp_full_match(f[36], '[+-]?[0-9]+') AND TRY_CAST(f[36] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'apptype' AS column_name, count_if(f[37] <> '' AND NOT (regexp_full_match(f[37], '[+-]?[0-9]+') AND TRY_CAST(f[37] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'paymode' AS column_name, count_if(f[39] <> '' AND NOT (regexp_full_match(f[39], '[+-]?[0-9]+') AND TRY_CAST(f[39] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'isbid' AS column_name, count_if(f[40] <> '' AND NOT (regexp_full_match(f[40], '[+-]?[0-9]+') AND TRY_CAST(f[40] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'bidprice' AS column_name, count_if(f[41] <> '' AND NOT regexp_full_match(regexp_replace(f[41], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'winprice' AS column_name, count_if(f[42] <> '' AND NOT regexp_full_match(regexp_replace(f[42], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'iswin' AS column_name, count_if(f[43] <> '' AND NOT (regexp_full_match(f[43], '[+-]?[0-9]+') AND TRY_CAST(f[43] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'rate' AS column_name, count_if(f[45] <> '' AND NOT regexp_full_match(regexp_replace(f[45], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'cnywinprice' AS column_name, count_if(f[46] <> '' AND NOT regexp_full_match(regexp_replace(f[46], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'isqualityapp' AS column_name, count_if(f[58] <> '' AND NOT (regexp_full_match(f[58], '[+-]?[0-9]+') AND TRY_CAST(f[58] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'bidfloor' AS column_name, count_if(f[59] <> '' AND NOT regexp_full_match(regexp_replace(f[59], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'aw' AS column_name, count_if(f[60] <> '' AND NOT (regexp_full_match(f[60], '[+-]?[0-9]+') AND TRY_CAST(f[60] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'ah' AS column_name, count_if(f[61] <> '' AND NOT (regexp_full_match(f[61], '[+-]?[0-9]+') AND TRY_CAST(f[61] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'iptype' AS column_name, count_if(f[74] <> '' AND NOT (regexp_full_match(f[74], '[+-]?[0-9]+') AND TRY_CAST(f[74] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
UNION ALL SELECT 'initbidprice' AS column_name, count_if(f[75] <> '' AND NOT regexp_full_match(regexp_replace(f[75], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adpayment' AS column_name, count_if(f[76] <> '' AND NOT regexp_full_match(regexp_replace(f[76], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'agentrate' AS column_name, count_if(f[77] <> '' AND NOT regexp_full_match(regexp_replace(f[77], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'lomarkrate' AS column_name, count_if(f[78] <> '' AND NOT regexp_full_match(regexp_replace(f[78], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'adxrate' AS column_name, count_if(f[79] <> '' AND NOT regexp_full_match(regexp_replace(f[79], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)'))::BIGINT AS failures FROM kept
UNION ALL SELECT 'mediatype' AS column_name, count_if(f[85] <> '' AND NOT (regexp_full_match(f[85], '[+-]?[0-9]+') AND TRY_CAST(f[85] AS INTEGER) IS NOT NULL))::BIGINT AS failures FROM kept
