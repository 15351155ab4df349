-- render values
select cast(emp_no as varchar) as emp_no, cast(birth_date as varchar) as birth_date, first_name as first_name, last_name as last_name, gender as gender, cast(hire_date as varchar) as hire_date, dept_no as dept_no, email as email, job_title as job_title, cast(rating as varchar) as rating, cast(fte as varchar) as fte, cast(base_salary as varchar) as base_salary, cast(is_active as varchar) as is_active, cast(updated_at as varchar) as updated_at, hex(photo_sha) as photo_sha, notes as notes from staff
