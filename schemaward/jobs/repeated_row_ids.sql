-- repeated row ids
select 'staff' as table_name, cast(emp_no as varchar) as row_id, count(*) as n from staff group by emp_no having count(*) > 1
union all
select 'staff_copy' as table_name, cast(emp_no as varchar) as row_id, count(*) as n from staff_copy group by emp_no having count(*) > 1
union all
select 'departments' as table_name, cast(dept_no as varchar) as row_id, count(*) as n from departments group by dept_no having count(*) > 1
