WITH features AS (SELECT row_number() OVER (ORDER BY line_no) AS row_num, * EXCLUDE (line_no) FROM prospects),
labels AS (SELECT row_number() OVER (ORDER BY line_no) AS row_num, label FROM offer_targets),
aligned AS (SELECT l.row_num, l.label, f.age, f.is_employed, f.is_retired, f.sex, f.number_of_children, f.number_of_dependent_people, f.education, f.marital_status, f.branch_of_employment, f.position_in_company, f.company_ownership, f.relationship_to_foreign_capital, f.direction_of_activity_inside_company, f.family_income, f.personal_income, f.city_of_registration, f.city_of_living, f.postal_address_of_city, f.city_of_branch_loan_was_taken, f.state, f.is_residence_mailing_address_match, f.is_registered_postal_address_match, f.is_postal_actual_address_match, f.portal_address, f.registration_area, f.owner_of_apartment, f.number_of_cars, f.is_owns_car_produced_domestically, f.is_owns_house_outside_city, f.is_owns_cottage, f.is_owns_garage, f.is_owns_land, f.amount_of_last_loan, f.term_of_loan, f.down_payment, f.is_driver_license_indivated, f.is_state_pension_fund_indivated, f.number_months_living_residence_address, f.duration_work_current_working_place, f.is_stationary_phone_at_residence_address, f.is_stationary_phone_at_registration_address, f.is_there_a_work_phone, f.number_of_loans, f.number_of_closed_loans, f.number_of_payments, f.number_payment_delays, f.max_order_number_delay, f.avg_amount_delayed_payment, f.max_amount_delayed_payment, f.utilized_cards
            FROM labels l JOIN features f ON l.row_num = f.row_num),
filled AS (SELECT row_num, coalesce(CASE WHEN isnan(label) THEN NULL ELSE label END, 31.0) AS label, coalesce(CASE WHEN isnan(age) THEN NULL ELSE age END, 31.0) AS age, coalesce(CASE WHEN isnan(is_employed) THEN NULL ELSE is_employed END, 31.0) AS is_employed, coalesce(CASE WHEN isnan(is_retired) THEN NULL ELSE is_retired END, 31.0) AS is_retired, coalesce(CASE WHEN isnan(sex) THEN NULL ELSE sex END, 31.0) AS sex, coalesce(CASE WHEN isnan(number_of_children) THEN NULL ELSE number_of_children END, 31.0) AS number_of_children, coalesce(CASE WHEN isnan(number_of_dependent_people) THEN NULL ELSE number_of_dependent_people END, 31.0) AS number_of_dependent_people, coalesce(CASE WHEN isnan(education) THEN NULL ELSE education END, 31.0) AS education, coalesce(CASE WHEN isnan(marital_status) THEN NULL ELSE marital_status END, 31.0) AS marital_status, coalesce(CASE WHEN isnan(branch_of_employment) THEN NULL ELSE branch_of_employment END, 31.0) AS branch_of_employment, coalesce(CASE WHEN isnan(position_in_company) THEN NULL ELSE position_in_company END, 31.0) AS position_in_company, coalesce(CASE WHEN isnan(company_ownership) THEN NULL ELSE company_ownership END, 31.0) AS company_ownership, coalesce(CASE WHEN isnan(relationship_to_foreign_capital) THEN NULL ELSE relationship_to_foreign_capital END, 31.0) AS relationship_to_foreign_capital, coalesce(CASE WHEN isnan(direction_of_activity_inside_company) THEN NULL ELSE direction_of_activity_inside_company END, 31.0) AS direction_of_activity_inside_company, coalesce(CASE WHEN isnan(family_income) THEN NULL ELSE family_income END, 31.0) AS family_income, coalesce(CASE WHEN isnan(personal_income) THEN NULL ELSE personal_income END, 31.0) AS personal_income, coalesce(CASE WHEN isnan(city_of_registration) THEN NULL ELSE city_of_registration END, 31.0) AS city_of_registration, coalesce(CASE WHEN isnan(city_of_living) THEN NULL ELSE city_of_living END, 31.0) AS city_of_living, coalesce(CASE WHEN isnan(postal_address_of_city) THEN NULL ELSE postal_address_of_city END, 31.0) AS postal_address_of_city, coalesce(CASE WHEN isnan(city_of_branch_loan_was_taken) THEN NULL ELSE city_of_branch_loan_was_taken END, 31.0) AS city_of_branch_loan_was_taken, coalesce(CASE WHEN isnan(state) THEN NULL ELSE state END, 31.0) AS state, coalesce(CASE WHEN isnan(is_residence_mailing_address_match) THEN NULL ELSE is_residence_mailing_address_match END, 31.0) AS is_residence_mailing_address_match, coalesce(CASE WHEN isnan(is_registered_postal_address_match) THEN NULL ELSE is_registered_postal_address_match END, 31.0) AS is_registered_postal_address_match, coalesce(CASE WHEN isnan(is_postal_actual_address_match) THEN NULL ELSE is_postal_actual_address_match END, 31.0) AS is_postal_actual_address_match, coalesce(CASE WHEN isnan(portal_address) THEN NULL ELSE portal_address END, 31.0) AS portal_address, coalesce(CASE WHEN isnan(registration_area) THEN NULL ELSE registration_area END, 31.0) AS registration_area, coalesce(CASE WHEN isnan(owner_of_apartment) THEN NULL ELSE owner_of_apartment END, 31.0) AS owner_of_apartment, coalesce(CASE WHEN isnan(number_of_cars) THEN NULL ELSE number_of_cars END, 31.0) AS number_of_cars, coalesce(CASE WHEN isnan(is_owns_car_produced_domestically) THEN NULL ELSE is_owns_car_produced_domestically END, 31.0) AS is_owns_car_produced_domestically, coalesce(CASE WHEN isnan(is_owns_house_outside_city) THEN NULL ELSE is_owns_house_outside_city END, 31.0) AS is_owns_house_outside_city, coalesce(CASE WHEN isnan(is_owns_cottage) THEN NULL ELSE is_owns_cottage END, 31.0) AS is_owns_cottage, coalesce(CASE WHEN isnan(is_owns_garage) THEN NULL ELSE is_owns_garage END, 31.0) AS is_owns_garage, coalesce(CASE WHEN isnan(is_owns_land) THEN NULL ELSE is_owns_land END, 31.0) AS is_owns_land, coalesce(CASE WHEN isnan(amount_of_last_loan) THEN NULL ELSE amount_of_last_loan END, 31.0) AS amount_of_last_loan, coalesce(CASE WHEN isnan(term_of_loan) THEN NULL ELSE term_of_loan END, 31.0) AS term_of_loan, coalesce(CASE WHEN isnan(down_payment) THEN NULL ELSE down_payment END, 31.0) AS down_payment, coalesce(CASE WHEN isnan(is_driver_license_indivated) THEN NULL ELSE is_driver_license_indivated END, 31.0) AS is_driver_license_indivated, coalesce(CASE WHEN isnan(is_state_pension_fund_indivated) THEN NULL ELSE is_state_pension_fund_indivated END, 31.0) AS is_state_pension_fund_indivated, coalesce(CASE WHEN isnan(number_months_living_residence_address) THEN NULL ELSE number_months_living_residence_address END, 31.0) AS number_months_living_residence_address, coalesce(CASE WHEN isnan(duration_work_current_working_place) THEN NULL ELSE duration_work_current_working_place END, 31.0) AS duration_work_current_working_place, coalesce(CASE WHEN isnan(is_stationary_phone_at_residence_address) THEN NULL ELSE is_stationary_phone_at_residence_address END, 31.0) AS is_stationary_phone_at_residence_address, coalesce(CASE WHEN isnan(is_stationary_phone_at_registration_address) THEN NULL ELSE is_stationary_phone_at_registration_address END, 31.0) AS is_stationary_phone_at_registration_address, coalesce(CASE WHEN isnan(is_there_a_work_phone) THEN NULL ELSE is_there_a_work_phone END, 31.0) AS is_there_a_work_phone, coalesce(CASE WHEN isnan(number_of_loans) THEN NULL ELSE number_of_loans END, 31.0) AS number_of_loans, coalesce(CASE WHEN isnan(number_of_closed_loans) THEN NULL ELSE number_of_closed_loans END, 31.0) AS number_of_closed_loans, coalesce(CASE WHEN isnan(number_of_payments) THEN NULL ELSE number_of_payments END, 31.0) AS number_of_payments, coalesce(CASE WHEN isnan(number_payment_delays) THEN NULL ELSE number_payment_delays END, 31.0) AS number_payment_delays, coalesce(CASE WHEN isnan(max_order_number_delay) THEN NULL ELSE max_order_number_delay END, 31.0) AS max_order_number_delay, coalesce(CASE WHEN isnan(avg_amount_delayed_payment) THEN NULL ELSE avg_amount_delayed_payment END, 31.0) AS avg_amount_delayed_payment, coalesce(CASE WHEN isnan(max_amount_delayed_payment) THEN NULL ELSE max_amount_delayed_payment END, 31.0) AS max_amount_delayed_payment, coalesce(CASE WHEN isnan(utilized_cards) THEN NULL ELSE utilized_cards END, 31.0) AS utilized_cards FROM aligned),
widths AS (SELECT coalesce(CAST(max(CASE WHEN is_employed >= 0 AND is_employed = floor(is_employed) THEN is_employed END) AS INTEGER), 0) AS w_is_employed, coalesce(CAST(max(CASE WHEN is_retired >= 0 AND is_retired = floor(is_retired) THEN is_retired END) AS INTEGER), 0) AS w_is_retired, coalesce(CAST(max(CASE WHEN sex >= 0 AND sex = floor(sex) THEN sex END) AS INTEGER), 0) AS w_sex, coalesce(CAST(max(CASE WHEN education >= 0 AND education = floor(education) THEN education END) AS INTEGER), 0) AS w_education, coalesce(CAST(max(CASE WHEN marital_status >= 0 AND marital_status = floor(marital_status) THEN marital_status END) AS INTEGER), 0) AS w_marital_status, coalesce(CAST(max(CASE WHEN branch_of_employment >= 0 AND branch_of_employment = floor(branch_of_employment) THEN branch_of_employment END) AS INTEGER), 0) AS w_branch_of_employment, coalesce(CAST(max(CASE WHEN position_in_company >= 0 AND position_in_company = floor(position_in_company) THEN position_in_company END) AS INTEGER), 0) AS w_position_in_company, coalesce(CAST(max(CASE WHEN company_ownership >= 0 AND company_ownership = floor(company_ownership) THEN company_ownership END) AS INTEGER), 0) AS w_company_ownership, coalesce(CAST(max(CASE WHEN relationship_to_foreign_capital >= 0 AND relationship_to_foreign_capital = floor(relationship_to_foreign_capital) THEN relationship_to_foreign_capital END) AS INTEGER), 0) AS w_relationship_to_foreign_capital, coalesce(CAST(max(CASE WHEN direction_of_activity_inside_company >= 0 AND direction_of_activity_inside_company = floor(direction_of_activity_inside_company) THEN direction_of_activity_inside_company END) AS INTEGER), 0) AS w_direction_of_activity_inside_company, coalesce(CAST(max(CASE WHEN family_income >= 0 AND family_income = floor(family_income) THEN family_income END) AS INTEGER), 0) AS w_family_income, coalesce(CAST(max(CASE WHEN city_of_registration >= 0 AND city_of_registration = floor(city_of_registration) THEN city_of_registration END) AS INTEGER), 0) AS w_city_of_registration, coalesce(CAST(max(CASE WHEN city_of_living >= 0 AND city_of_living = floor(city_of_living) THEN city_of_living END) AS INTEGER), 0) AS w_city_of_living, coalesce(CAST(max(CASE WHEN postal_address_of_city >= 0 AND postal_address_of_city = floor(postal_address_of_city) THEN postal_address_of_city END) AS INTEGER), 0) AS w_postal_address_of_city, coalesce(CAST(max(CASE WHEN city_of_branch_loan_was_taken >= 0 AND city_of_branch_loan_was_taken = floor(city_of_branch_loan_was_taken) THEN city_of_branch_loan_was_taken END) AS INTEGER), 0) AS w_city_of_branch_loan_was_taken, coalesce(CAST(max(CASE WHEN state >= 0 AND state = floor(state) THEN state END) AS INTEGER), 0) AS w_state FROM filled)
SELECT f.row_num, f.label,
       list_concat([f.age, f.number_of_children, f.number_of_dependent_people, f.personal_income, f.is_residence_mailing_address_match, f.is_registered_postal_address_match, f.is_postal_actual_address_match, f.portal_address, f.registration_area, f.owner_of_apartment, f.number_of_cars, f.is_owns_car_produced_domestically, f.is_owns_house_outside_city, f.is_owns_cottage, f.is_owns_garage, f.is_owns_land, f.amount_of_last_loan, f.term_of_loan, f.down_payment, f.is_driver_license_indivated, f.is_state_pension_fund_indivated, f.number_months_living_residence_address, f.duration_work_current_working_place, f.is_stationary_phone_at_residence_address, f.is_stationary_phone_at_registration_address, f.is_there_a_work_phone, f.number_of_loans, f.number_of_closed_loans, f.number_of_payments, f.number_payment_delays, f.max_order_number_delay, f.avg_amount_delayed_payment, f.max_amount_delayed_payment, f.utilized_cards], CASE WHEN w.w_is_employed = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.is_employed = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_is_employed)] END, CASE WHEN w.w_is_retired = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.is_retired = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_is_retired)] END, CASE WHEN w.w_sex = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.sex = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_sex)] END, CASE WHEN w.w_education = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.education = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_education)] END, CASE WHEN w.w_marital_status = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.marital_status = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_marital_status)] END, CASE WHEN w.w_branch_of_employment = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.branch_of_employment = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_branch_of_employment)] END, CASE WHEN w.w_position_in_company = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.position_in_company = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_position_in_company)] END, CASE WHEN w.w_company_ownership = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.company_ownership = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_company_ownership)] END, CASE WHEN w.w_relationship_to_foreign_capital = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.relationship_to_foreign_capital = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_relationship_to_foreign_capital)] END, CASE WHEN w.w_direction_of_activity_inside_company = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.direction_of_activity_inside_company = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_direction_of_activity_inside_company)] END, CASE WHEN w.w_family_income = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.family_income = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_family_income)] END, CASE WHEN w.w_city_of_registration = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.city_of_registration = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_city_of_registration)] END, CASE WHEN w.w_city_of_living = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.city_of_living = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_city_of_living)] END, CASE WHEN w.w_postal_address_of_city = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.postal_address_of_city = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_postal_address_of_city)] END, CASE WHEN w.w_city_of_branch_loan_was_taken = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.city_of_branch_loan_was_taken = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_city_of_branch_loan_was_taken)] END, CASE WHEN w.w_state = 0 THEN CAST([] AS DOUBLE[]) ELSE [CASE WHEN f.state = k THEN 1.0 ELSE 0.0 END FOR k IN range(0, w.w_state)] END) AS features
FROM filled f, widths w
