-- compare row counts
select 'staff' as table_name, (select count(*) from staff) as source_rows, (select count(*) from staff_copy) as target_rows, (select count(*) from staff) - (select count(*) from staff_copy) as difference
union all select 'salary_history', (select count(*) from salary_history), (select count(*) from salary_history_copy), (select count(*) from salary_history) - (select count(*) from salary_history_copy)
union all select 'departments', (select count(*) from departments), null, null
