-- copy schema with manifest
select 'departments' as table_name, (select count(*) from departments) as source_rows, (select count(*) from departments) as target_rows
union all
select 'salary_history' as table_name, (select count(*) from salary_history) as source_rows, (select count(*) from salary_history) as target_rows
union all
select 'staff' as table_name, (select count(*) from staff) as source_rows, (select count(*) from staff) as target_rows
