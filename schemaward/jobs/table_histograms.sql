-- table histograms
select 'emp_no' as column_name, cast(emp_no as varchar) as value, count(*) as count from staff group by emp_no
union all
select 'birth_date' as column_name, cast(birth_date as varchar) as value, count(*) as count from staff group by birth_date
union all
select 'first_name' as column_name, first_name as value, count(*) as count from staff group by first_name
union all
select 'last_name' as column_name, last_name as value, count(*) as count from staff group by last_name
union all
select 'gender' as column_name, gender as value, count(*) as count from staff group by gender
union all
select 'hire_date' as column_name, cast(hire_date as varchar) as value, count(*) as count from staff group by hire_date
union all
select 'dept_no' as column_name, dept_no as value, count(*) as count from staff group by dept_no
union all
select 'email' as column_name, email as value, count(*) as count from staff group by email
union all
select 'job_title' as column_name, job_title as value, count(*) as count from staff group by job_title
union all
select 'rating' as column_name, cast(rating as varchar) as value, count(*) as count from staff group by rating
union all
select 'fte' as column_name, cast(fte as varchar) as value, count(*) as count from staff group by fte
union all
select 'base_salary' as column_name, cast(base_salary as varchar) as value, count(*) as count from staff group by base_salary
union all
select 'is_active' as column_name, cast(is_active as varchar) as value, count(*) as count from staff group by is_active
union all
select 'updated_at' as column_name, cast(updated_at as varchar) as value, count(*) as count from staff group by updated_at
union all
select 'photo_sha' as column_name, hex(photo_sha) as value, count(*) as count from staff group by photo_sha
union all
select 'notes' as column_name, notes as value, count(*) as count from staff group by notes
