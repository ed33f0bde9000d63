SELECT log_file, line_no, row_number() OVER (ORDER BY log_file, line_no) AS row_num
FROM access_log
