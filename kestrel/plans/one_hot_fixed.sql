SELECT line_no,
       [CASE WHEN family_income = k THEN 1.0 ELSE 0.0 END FOR k IN range(1, 6)] AS family_income_onehot,
       [CASE WHEN direction_of_activity_inside_company = k THEN 1.0 ELSE 0.0 END FOR k IN range(1, 10)] AS direction_of_activity_inside_company_onehot
FROM prospects
