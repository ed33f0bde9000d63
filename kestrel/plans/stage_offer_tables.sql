SELECT row_number() OVER (ORDER BY line_no) AS row_num, label FROM offer_targets
