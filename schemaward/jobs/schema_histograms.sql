-- schema histograms
select 'departments' as table_name, 'dept_no' as column_name, dept_no as value, count(*) as count from departments group by dept_no
union all
select 'departments' as table_name, 'dept_name' as column_name, dept_name as value, count(*) as count from departments group by dept_name
union all
select 'departments' as table_name, 'manager_emp_no' as column_name, cast(manager_emp_no as varchar) as value, count(*) as count from departments group by manager_emp_no
union all
select 'departments' as table_name, 'budget' as column_name, cast(budget as varchar) as value, count(*) as count from departments group by budget
union all
select 'departments' as table_name, 'created_at' as column_name, cast(created_at as varchar) as value, count(*) as count from departments group by created_at
union all
select 'departments' as table_name, 'cost_center' as column_name, cost_center as value, count(*) as count from departments group by cost_center
union all
select 'salary_history' as table_name, 'emp_no' as column_name, cast(emp_no as varchar) as value, count(*) as count from salary_history group by emp_no
union all
select 'salary_history' as table_name, 'salary' as column_name, cast(salary as varchar) as value, count(*) as count from salary_history group by salary
union all
select 'salary_history' as table_name, 'currency' as column_name, currency as value, count(*) as count from salary_history group by currency
union all
select 'salary_history' as table_name, 'from_date' as column_name, cast(from_date as varchar) as value, count(*) as count from salary_history group by from_date
union all
select 'salary_history' as table_name, 'to_date' as column_name, cast(to_date as varchar) as value, count(*) as count from salary_history group by to_date
union all
select 'salary_history' as table_name, 'changed_at' as column_name, cast(changed_at as varchar) as value, count(*) as count from salary_history group by changed_at
union all
select 'salary_history' as table_name, 'recorded_at' as column_name, cast(recorded_at as varchar) as value, count(*) as count from salary_history group by recorded_at
union all
select 'salary_history' as table_name, 'change_reason' as column_name, change_reason as value, count(*) as count from salary_history group by change_reason
union all
select 'salary_history' as table_name, 'approved_by' as column_name, cast(approved_by as varchar) as value, count(*) as count from salary_history group by approved_by
union all
select 'salary_history' as table_name, 'comment' as column_name, comment as value, count(*) as count from salary_history group by comment
union all
select 'staff' as table_name, 'emp_no' as column_name, cast(emp_no as varchar) as value, count(*) as count from staff group by emp_no
union all
select 'staff' as table_name, 'birth_date' as column_name, cast(birth_date as varchar) as value, count(*) as count from staff group by birth_date
union all
select 'staff' as table_name, 'first_name' as column_name, first_name as value, count(*) as count from staff group by first_name
union all
select 'staff' as table_name, 'last_name' as column_name, last_name as value, count(*) as count from staff group by last_name
union all
select 'staff' as table_name, 'gender' as column_name, gender as value, count(*) as count from staff group by gender
union all
select 'staff' as table_name, 'hire_date' as column_name, cast(hire_date as varchar) as value, count(*) as count from staff group by hire_date
union all
select 'staff' as table_name, 'dept_no' as column_name, dept_no as value, count(*) as count from staff group by dept_no
union all
select 'staff' as table_name, 'email' as column_name, email as value, count(*) as count from staff group by email
union all
select 'staff' as table_name, 'job_title' as column_name, job_title as value, count(*) as count from staff group by job_title
union all
select 'staff' as table_name, 'rating' as column_name, cast(rating as varchar) as value, count(*) as count from staff group by rating
union all
select 'staff' as table_name, 'fte' as column_name, cast(fte as varchar) as value, count(*) as count from staff group by fte
union all
select 'staff' as table_name, 'base_salary' as column_name, cast(base_salary as varchar) as value, count(*) as count from staff group by base_salary
union all
select 'staff' as table_name, 'is_active' as column_name, cast(is_active as varchar) as value, count(*) as count from staff group by is_active
union all
select 'staff' as table_name, 'updated_at' as column_name, cast(updated_at as varchar) as value, count(*) as count from staff group by updated_at
union all
select 'staff' as table_name, 'photo_sha' as column_name, hex(photo_sha) as value, count(*) as count from staff group by photo_sha
union all
select 'staff' as table_name, 'notes' as column_name, notes as value, count(*) as count from staff group by notes
