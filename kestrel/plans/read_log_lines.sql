SELECT log_file, line_no, line FROM access_log
