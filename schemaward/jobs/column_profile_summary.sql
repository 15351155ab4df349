-- column profile summary
select 'departments' as table_name, 'dept_no' as column_name, (select count(*) from departments) as rows, (select count(*) from departments where dept_no is null) as nulls, (select count(distinct dept_no) from departments) as distinct, (select v from (select dept_no as v, count(*) as n from departments where dept_no is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select dept_no as v, count(*) as n from departments where dept_no is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'departments' as table_name, 'dept_name' as column_name, (select count(*) from departments) as rows, (select count(*) from departments where dept_name is null) as nulls, (select count(distinct dept_name) from departments) as distinct, (select v from (select dept_name as v, count(*) as n from departments where dept_name is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select dept_name as v, count(*) as n from departments where dept_name is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'departments' as table_name, 'manager_emp_no' as column_name, (select count(*) from departments) as rows, (select count(*) from departments where manager_emp_no is null) as nulls, (select count(distinct cast(manager_emp_no as varchar)) from departments) as distinct, (select v from (select cast(manager_emp_no as varchar) as v, count(*) as n from departments where manager_emp_no is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(manager_emp_no as varchar) as v, count(*) as n from departments where manager_emp_no is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'departments' as table_name, 'budget' as column_name, (select count(*) from departments) as rows, (select count(*) from departments where budget is null) as nulls, (select count(distinct cast(budget as varchar)) from departments) as distinct, (select v from (select cast(budget as varchar) as v, count(*) as n from departments where budget is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(budget as varchar) as v, count(*) as n from departments where budget is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'departments' as table_name, 'created_at' as column_name, (select count(*) from departments) as rows, (select count(*) from departments where created_at is null) as nulls, (select count(distinct cast(created_at as varchar)) from departments) as distinct, (select v from (select cast(created_at as varchar) as v, count(*) as n from departments where created_at is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(created_at as varchar) as v, count(*) as n from departments where created_at is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'departments' as table_name, 'cost_center' as column_name, (select count(*) from departments) as rows, (select count(*) from departments where cost_center is null) as nulls, (select count(distinct cost_center) from departments) as distinct, (select v from (select cost_center as v, count(*) as n from departments where cost_center is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cost_center as v, count(*) as n from departments where cost_center is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'emp_no' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where emp_no is null) as nulls, (select count(distinct cast(emp_no as varchar)) from salary_history) as distinct, (select v from (select cast(emp_no as varchar) as v, count(*) as n from salary_history where emp_no is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(emp_no as varchar) as v, count(*) as n from salary_history where emp_no is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'salary' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where salary is null) as nulls, (select count(distinct cast(salary as varchar)) from salary_history) as distinct, (select v from (select cast(salary as varchar) as v, count(*) as n from salary_history where salary is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(salary as varchar) as v, count(*) as n from salary_history where salary is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'currency' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where currency is null) as nulls, (select count(distinct currency) from salary_history) as distinct, (select v from (select currency as v, count(*) as n from salary_history where currency is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select currency as v, count(*) as n from salary_history where currency is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'from_date' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where from_date is null) as nulls, (select count(distinct cast(from_date as varchar)) from salary_history) as distinct, (select v from (select cast(from_date as varchar) as v, count(*) as n from salary_history where from_date is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(from_date as varchar) as v, count(*) as n from salary_history where from_date is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'to_date' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where to_date is null) as nulls, (select count(distinct cast(to_date as varchar)) from salary_history) as distinct, (select v from (select cast(to_date as varchar) as v, count(*) as n from salary_history where to_date is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(to_date as varchar) as v, count(*) as n from salary_history where to_date is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'changed_at' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where changed_at is null) as nulls, (select count(distinct cast(changed_at as varchar)) from salary_history) as distinct, (select v from (select cast(changed_at as varchar) as v, count(*) as n from salary_history where changed_at is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(changed_at as varchar) as v, count(*) as n from salary_history where changed_at is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'recorded_at' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where recorded_at is null) as nulls, (select count(distinct cast(recorded_at as varchar)) from salary_history) as distinct, (select v from (select cast(recorded_at as varchar) as v, count(*) as n from salary_history where recorded_at is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(recorded_at as varchar) as v, count(*) as n from salary_history where recorded_at is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'change_reason' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where change_reason is null) as nulls, (select count(distinct change_reason) from salary_history) as distinct, (select v from (select change_reason as v, count(*) as n from salary_history where change_reason is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select change_reason as v, count(*) as n from salary_history where change_reason is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'approved_by' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where approved_by is null) as nulls, (select count(distinct cast(approved_by as varchar)) from salary_history) as distinct, (select v from (select cast(approved_by as varchar) as v, count(*) as n from salary_history where approved_by is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(approved_by as varchar) as v, count(*) as n from salary_history where approved_by is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'salary_history' as table_name, 'comment' as column_name, (select count(*) from salary_history) as rows, (select count(*) from salary_history where comment is null) as nulls, (select count(distinct comment) from salary_history) as distinct, (select v from (select comment as v, count(*) as n from salary_history where comment is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select comment as v, count(*) as n from salary_history where comment is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'emp_no' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where emp_no is null) as nulls, (select count(distinct cast(emp_no as varchar)) from staff) as distinct, (select v from (select cast(emp_no as varchar) as v, count(*) as n from staff where emp_no is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(emp_no as varchar) as v, count(*) as n from staff where emp_no is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'birth_date' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where birth_date is null) as nulls, (select count(distinct cast(birth_date as varchar)) from staff) as distinct, (select v from (select cast(birth_date as varchar) as v, count(*) as n from staff where birth_date is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(birth_date as varchar) as v, count(*) as n from staff where birth_date is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'first_name' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where first_name is null) as nulls, (select count(distinct first_name) from staff) as distinct, (select v from (select first_name as v, count(*) as n from staff where first_name is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select first_name as v, count(*) as n from staff where first_name is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'last_name' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where last_name is null) as nulls, (select count(distinct last_name) from staff) as distinct, (select v from (select last_name as v, count(*) as n from staff where last_name is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select last_name as v, count(*) as n from staff where last_name is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'gender' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where gender is null) as nulls, (select count(distinct gender) from staff) as distinct, (select v from (select gender as v, count(*) as n from staff where gender is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select gender as v, count(*) as n from staff where gender is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'hire_date' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where hire_date is null) as nulls, (select count(distinct cast(hire_date as varchar)) from staff) as distinct, (select v from (select cast(hire_date as varchar) as v, count(*) as n from staff where hire_date is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(hire_date as varchar) as v, count(*) as n from staff where hire_date is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'dept_no' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where dept_no is null) as nulls, (select count(distinct dept_no) from staff) as distinct, (select v from (select dept_no as v, count(*) as n from staff where dept_no is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select dept_no as v, count(*) as n from staff where dept_no is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'email' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where email is null) as nulls, (select count(distinct email) from staff) as distinct, (select v from (select email as v, count(*) as n from staff where email is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select email as v, count(*) as n from staff where email is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'job_title' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where job_title is null) as nulls, (select count(distinct job_title) from staff) as distinct, (select v from (select job_title as v, count(*) as n from staff where job_title is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select job_title as v, count(*) as n from staff where job_title is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'rating' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where rating is null) as nulls, (select count(distinct cast(rating as varchar)) from staff) as distinct, (select v from (select cast(rating as varchar) as v, count(*) as n from staff where rating is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(rating as varchar) as v, count(*) as n from staff where rating is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'fte' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where fte is null) as nulls, (select count(distinct cast(fte as varchar)) from staff) as distinct, (select v from (select cast(fte as varchar) as v, count(*) as n from staff where fte is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(fte as varchar) as v, count(*) as n from staff where fte is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'base_salary' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where base_salary is null) as nulls, (select count(distinct cast(base_salary as varchar)) from staff) as distinct, (select v from (select cast(base_salary as varchar) as v, count(*) as n from staff where base_salary is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(base_salary as varchar) as v, count(*) as n from staff where base_salary is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'is_active' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where is_active is null) as nulls, (select count(distinct cast(is_active as varchar)) from staff) as distinct, (select v from (select cast(is_active as varchar) as v, count(*) as n from staff where is_active is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(is_active as varchar) as v, count(*) as n from staff where is_active is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'updated_at' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where updated_at is null) as nulls, (select count(distinct cast(updated_at as varchar)) from staff) as distinct, (select v from (select cast(updated_at as varchar) as v, count(*) as n from staff where updated_at is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select cast(updated_at as varchar) as v, count(*) as n from staff where updated_at is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'photo_sha' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where photo_sha is null) as nulls, (select count(distinct hex(photo_sha)) from staff) as distinct, (select v from (select hex(photo_sha) as v, count(*) as n from staff where photo_sha is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select hex(photo_sha) as v, count(*) as n from staff where photo_sha is not null group by 1 order by n desc, v asc limit 1)) as top_count
union all
select 'staff' as table_name, 'notes' as column_name, (select count(*) from staff) as rows, (select count(*) from staff where notes is null) as nulls, (select count(distinct notes) from staff) as distinct, (select v from (select notes as v, count(*) as n from staff where notes is not null group by 1 order by n desc, v asc limit 1)) as top_value, (select n from (select notes as v, count(*) as n from staff where notes is not null group by 1 order by n desc, v asc limit 1)) as top_count
