SELECT DISTINCT value AS word FROM stopword_lines
