SELECT string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS members FROM group_lines WHERE regexp_replace(value, '\t+$', '') <> ''
