SELECT value, len(string_split(value, ','))::INTEGER AS n_fields FROM log_lines WHERE len(string_split(value, ',')) < 85
