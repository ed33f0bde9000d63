SELECT log_file, line_no, line FROM access_log
WHERE line IS NULL OR NOT regexp_full_match(line, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] ("(?:[^"\\]*(?:\\.[^"\\]*)*)") (\d{3}) (\d+|-)(?: ("(?:[^"\\]*(?:\\.[^"\\]*)*)") ("(?:[^"\\]*(?:\\.[^"\\]*)*)"))?$')
