-- migrate schema
select 'departments' as table_name, (select count(*) from departments) as row_count, 6 as column_count
union all
select 'salary_history' as table_name, (select count(*) from salary_history) as row_count, 10 as column_count
union all
select 'staff' as table_name, (select count(*) from staff) as row_count, 16 as column_count
