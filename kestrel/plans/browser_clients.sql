WITH parsed AS (
    SELECT log_file, line_no,
           regexp_extract(line, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] ("(?:[^"\\]*(?:\\.[^"\\]*)*)") (\d{3}) (\d+|-)(?: ("(?:[^"\\]*(?:\\.[^"\\]*)*)") ("(?:[^"\\]*(?:\\.[^"\\]*)*)"))?$', 1) AS ip,
           regexp_extract(line, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] ("(?:[^"\\]*(?:\\.[^"\\]*)*)") (\d{3}) (\d+|-)(?: ("(?:[^"\\]*(?:\\.[^"\\]*)*)") ("(?:[^"\\]*(?:\\.[^"\\]*)*)"))?$', 7) AS size,
           regexp_extract(line, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] ("(?:[^"\\]*(?:\\.[^"\\]*)*)") (\d{3}) (\d+|-)(?: ("(?:[^"\\]*(?:\\.[^"\\]*)*)") ("(?:[^"\\]*(?:\\.[^"\\]*)*)"))?$', 9) AS qagent
    FROM access_log
    WHERE line IS NOT NULL AND regexp_full_match(line, '^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] ("(?:[^"\\]*(?:\\.[^"\\]*)*)") (\d{3}) (\d+|-)(?: ("(?:[^"\\]*(?:\\.[^"\\]*)*)") ("(?:[^"\\]*(?:\\.[^"\\]*)*)"))?$')
),
requests AS (
    SELECT log_file, line_no, ip,
           CASE WHEN size = '-' THEN NULL ELSE CAST(size AS BIGINT) END AS bytes,
           CASE WHEN length(qagent) >= 2 THEN substr(qagent, 2, length(qagent) - 2) END AS user_agent
    FROM parsed
),
classified AS (
    SELECT *, CASE
        WHEN contains(lower(user_agent), 'opera') OR contains(lower(user_agent), 'outlook')
             OR contains(lower(user_agent), 'msoffice') THEN 'OTHER'
        WHEN contains(lower(user_agent), 'msie') OR contains(lower(user_agent), 'trident/') THEN 'IE'
        WHEN contains(lower(user_agent), 'firefox') OR contains(lower(user_agent), 'chrome')
             OR contains(lower(user_agent), 'safari') OR contains(lower(user_agent), 'applewebkit')
             OR contains(lower(user_agent), 'seamonkey') OR contains(lower(user_agent), 'konqueror')
             OR contains(lower(user_agent), 'thunderbird') OR contains(lower(user_agent), 'bot')
             OR contains(lower(user_agent), 'spider') OR contains(lower(user_agent), 'crawler')
             OR contains(lower(user_agent), 'slurp') THEN 'OTHER'
        WHEN contains(lower(user_agent), 'mozilla') THEN 'MOZILLA'
        ELSE 'OTHER' END AS browser
    FROM requests
),
families AS (SELECT * FROM (VALUES ('IE'), ('MOZILLA'), ('OTHER')) t(browser))
SELECT f.browser, CAST(coalesce(c.clients, 0) AS BIGINT) AS clients
FROM families f LEFT JOIN (SELECT browser, count(DISTINCT ip) AS clients FROM classified GROUP BY browser) c
  ON f.browser = c.browser
