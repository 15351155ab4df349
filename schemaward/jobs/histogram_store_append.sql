-- histogram store append
select 'departments' as collection, 'R1' as run_id, 'dept_no' as column_name, dept_no as value, count(*) as count from departments group by dept_no
union all
select 'departments' as collection, 'R1' as run_id, 'dept_name' as column_name, dept_name as value, count(*) as count from departments group by dept_name
union all
select 'departments' as collection, 'R1' as run_id, 'manager_emp_no' as column_name, cast(manager_emp_no as varchar) as value, count(*) as count from departments group by manager_emp_no
union all
select 'departments' as collection, 'R1' as run_id, 'budget' as column_name, cast(budget as varchar) as value, count(*) as count from departments group by budget
union all
select 'departments' as collection, 'R1' as run_id, 'created_at' as column_name, cast(created_at as varchar) as value, count(*) as count from departments group by created_at
union all
select 'departments' as collection, 'R1' as run_id, 'cost_center' as column_name, cost_center as value, count(*) as count from departments group by cost_center
