-- table row counts
select table_name, count_rows as row_count from (select 'staff' as table_name, (select count(*) from staff) as count_rows union all select 'salary_history', (select count(*) from salary_history) union all select 'departments', (select count(*) from departments))
