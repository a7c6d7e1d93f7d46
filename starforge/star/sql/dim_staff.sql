SELECT staff_id, first_name, last_name, department_name, location, email_address
FROM staff JOIN department USING (department_id)
ORDER BY staff_id NULLS LAST
