-- comparison projection
select cast(emp_no as varchar) as row_id, birth_date, first_name, last_name, gender, hire_date, dept_no, email, job_title, rating, fte, base_salary, is_active, updated_at, photo_sha from staff
