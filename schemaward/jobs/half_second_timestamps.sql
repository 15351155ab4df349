-- half second timestamps
select 'departments' as table_name, 'created_at' as column_name, count(created_at) as rows, count(*) filter (where microsecond(created_at) % 1000000 = 500000) as halves from departments
union all
select 'salary_history' as table_name, 'changed_at' as column_name, count(changed_at) as rows, count(*) filter (where microsecond(changed_at) % 1000000 = 500000) as halves from salary_history
union all
select 'salary_history' as table_name, 'recorded_at' as column_name, count(recorded_at) as rows, count(*) filter (where microsecond(recorded_at) % 1000000 = 500000) as halves from salary_history
union all
select 'staff' as table_name, 'updated_at' as column_name, count(updated_at) as rows, count(*) filter (where microsecond(updated_at) % 1000000 = 500000) as halves from staff
