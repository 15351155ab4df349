-- table histograms compat
select 'emp_no' as column_name, coalesce(cast(emp_no as varchar), 'null') as value, count(*) as count from staff group by emp_no
union all
select 'birth_date' as column_name, coalesce(cast(birth_date as varchar), 'null') as value, count(*) as count from staff group by birth_date
union all
select 'first_name' as column_name, coalesce(first_name, 'null') as value, count(*) as count from staff group by first_name
union all
select 'last_name' as column_name, coalesce(last_name, 'null') as value, count(*) as count from staff group by last_name
union all
select 'gender' as column_name, coalesce(gender, 'null') as value, count(*) as count from staff group by gender
union all
select 'hire_date' as column_name, coalesce(cast(hire_date as varchar), 'null') as value, count(*) as count from staff group by hire_date
union all
select 'dept_no' as column_name, coalesce(dept_no, 'null') as value, count(*) as count from staff group by dept_no
union all
select 'email' as column_name, coalesce(email, 'null') as value, count(*) as count from staff group by email
union all
select 'job_title' as column_name, coalesce(job_title, 'null') as value, count(*) as count from staff group by job_title
union all
select 'rating' as column_name, coalesce(cast(rating as varchar), 'null') as value, count(*) as count from staff group by rating
union all
select 'fte' as column_name, coalesce(cast(fte as varchar), 'null') as value, count(*) as count from staff group by fte
union all
select 'base_salary' as column_name, coalesce(cast(base_salary as varchar), 'null') as value, count(*) as count from staff group by base_salary
union all
select 'is_active' as column_name, coalesce(cast(is_active as varchar), 'null') as value, count(*) as count from staff group by is_active
union all
select 'updated_at' as column_name, coalesce(case when contains(cast(updated_at as varchar), '.') then cast(updated_at as varchar) else cast(updated_at as varchar) || '.0' end, 'null') as value, count(*) as count from staff group by updated_at
union all
select 'photo_sha' as column_name, coalesce(hex(photo_sha), 'null') as value, count(*) as count from staff group by photo_sha
union all
select 'notes' as column_name, coalesce(notes, 'null') as value, count(*) as count from staff group by notes
