-- null text collisions
select 'departments' as table_name, 'dept_no' as column_name, count(*) filter (where dept_no is null) as nulls, count(*) filter (where dept_no = 'null') as null_texts from departments
union all
select 'departments' as table_name, 'dept_name' as column_name, count(*) filter (where dept_name is null) as nulls, count(*) filter (where dept_name = 'null') as null_texts from departments
union all
select 'departments' as table_name, 'cost_center' as column_name, count(*) filter (where cost_center is null) as nulls, count(*) filter (where cost_center = 'null') as null_texts from departments
union all
select 'salary_history' as table_name, 'currency' as column_name, count(*) filter (where currency is null) as nulls, count(*) filter (where currency = 'null') as null_texts from salary_history
union all
select 'salary_history' as table_name, 'change_reason' as column_name, count(*) filter (where change_reason is null) as nulls, count(*) filter (where change_reason = 'null') as null_texts from salary_history
union all
select 'salary_history' as table_name, 'comment' as column_name, count(*) filter (where comment is null) as nulls, count(*) filter (where comment = 'null') as null_texts from salary_history
union all
select 'staff' as table_name, 'first_name' as column_name, count(*) filter (where first_name is null) as nulls, count(*) filter (where first_name = 'null') as null_texts from staff
union all
select 'staff' as table_name, 'last_name' as column_name, count(*) filter (where last_name is null) as nulls, count(*) filter (where last_name = 'null') as null_texts from staff
union all
select 'staff' as table_name, 'gender' as column_name, count(*) filter (where gender is null) as nulls, count(*) filter (where gender = 'null') as null_texts from staff
union all
select 'staff' as table_name, 'dept_no' as column_name, count(*) filter (where dept_no is null) as nulls, count(*) filter (where dept_no = 'null') as null_texts from staff
union all
select 'staff' as table_name, 'email' as column_name, count(*) filter (where email is null) as nulls, count(*) filter (where email = 'null') as null_texts from staff
union all
select 'staff' as table_name, 'job_title' as column_name, count(*) filter (where job_title is null) as nulls, count(*) filter (where job_title = 'null') as null_texts from staff
union all
select 'staff' as table_name, 'notes' as column_name, count(*) filter (where notes is null) as nulls, count(*) filter (where notes = 'null') as null_texts from staff
