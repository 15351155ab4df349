-- match null
select 'emp_no' as column_name, count(*) filter (where emp_no is null) as rows from staff
union all
select 'birth_date' as column_name, count(*) filter (where birth_date is null) as rows from staff
union all
select 'first_name' as column_name, count(*) filter (where first_name is null) as rows from staff
union all
select 'last_name' as column_name, count(*) filter (where last_name is null) as rows from staff
union all
select 'gender' as column_name, count(*) filter (where gender is null) as rows from staff
union all
select 'hire_date' as column_name, count(*) filter (where hire_date is null) as rows from staff
union all
select 'dept_no' as column_name, count(*) filter (where dept_no is null) as rows from staff
union all
select 'email' as column_name, count(*) filter (where email is null) as rows from staff
union all
select 'job_title' as column_name, count(*) filter (where job_title is null) as rows from staff
union all
select 'rating' as column_name, count(*) filter (where rating is null) as rows from staff
union all
select 'fte' as column_name, count(*) filter (where fte is null) as rows from staff
union all
select 'base_salary' as column_name, count(*) filter (where base_salary is null) as rows from staff
union all
select 'is_active' as column_name, count(*) filter (where is_active is null) as rows from staff
union all
select 'updated_at' as column_name, count(*) filter (where updated_at is null) as rows from staff
union all
select 'photo_sha' as column_name, count(*) filter (where photo_sha is null) as rows from staff
union all
select 'notes' as column_name, count(*) filter (where notes is null) as rows from staff
