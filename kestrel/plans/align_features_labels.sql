WITH features AS (SELECT row_number() OVER (ORDER BY line_no) AS row_num, * EXCLUDE (line_no) FROM prospects),
labels AS (SELECT row_number() OVER (ORDER BY line_no) AS row_num, label FROM offer_targets),
aligned AS (SELECT l.row_num, l.label, f.age, f.is_employed, f.is_retired, f.sex, f.number_of_children, f.number_of_dependent_people, f.education, f.marital_status, f.branch_of_employment, f.position_in_company, f.company_ownership, f.relationship_to_foreign_capital, f.direction_of_activity_inside_company, f.family_income, f.personal_income, f.city_of_registration, f.city_of_living, f.postal_address_of_city, f.city_of_branch_loan_was_taken, f.state, f.is_residence_mailing_address_match, f.is_registered_postal_address_match, f.is_postal_actual_address_match, f.portal_address, f.registration_area, f.owner_of_apartment, f.number_of_cars, f.is_owns_car_produced_domestically, f.is_owns_house_outside_city, f.is_owns_cottage, f.is_owns_garage, f.is_owns_land, f.amount_of_last_loan, f.term_of_loan, f.down_payment, f.is_driver_license_indivated, f.is_state_pension_fund_indivated, f.number_months_living_residence_address, f.duration_work_current_working_place, f.is_stationary_phone_at_residence_address, f.is_stationary_phone_at_registration_address, f.is_there_a_work_phone, f.number_of_loans, f.number_of_closed_loans, f.number_of_payments, f.number_payment_delays, f.max_order_number_delay, f.avg_amount_delayed_payment, f.max_amount_delayed_payment, f.utilized_cards
            FROM labels l JOIN features f ON l.row_num = f.row_num)
SELECT * FROM aligned
