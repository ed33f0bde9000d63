SELECT row_number() OVER (ORDER BY line_no) AS row_num, age, is_employed, is_retired, sex, number_of_children, number_of_dependent_people, education, marital_status, branch_of_employment, position_in_company, company_ownership, relationship_to_foreign_capital, direction_of_activity_inside_company, family_income, personal_income, city_of_registration, city_of_living, postal_address_of_city, city_of_branch_loan_was_taken, state, is_residence_mailing_address_match, is_registered_postal_address_match, is_postal_actual_address_match, portal_address, registration_area, owner_of_apartment, number_of_cars, is_owns_car_produced_domestically, is_owns_house_outside_city, is_owns_cottage, is_owns_garage, is_owns_land, amount_of_last_loan, term_of_loan, down_payment, is_driver_license_indivated, is_state_pension_fund_indivated, number_months_living_residence_address, duration_work_current_working_place, is_stationary_phone_at_residence_address, is_stationary_phone_at_registration_address, is_there_a_work_phone, number_of_loans, number_of_closed_loans, number_of_payments, number_payment_delays, max_order_number_delay, avg_amount_delayed_payment, max_amount_delayed_payment, utilized_cards FROM prospects
