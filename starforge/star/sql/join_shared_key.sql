SELECT department_id, staff_id, first_name, last_name, email_address, department_name, location
FROM staff JOIN department USING (department_id)
