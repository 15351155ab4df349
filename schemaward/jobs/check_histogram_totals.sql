-- check histogram totals
with latest as (select collection, max(run_id) as run_id from histogram_docs group by collection), d as (select distinct collection, run_id, chunk, columnName, list_sort(entryHistograms) as entries from histogram_docs join latest using (collection, run_id)), per as (select collection, columnName, coalesce((select sum(case when regexp_full_match(x.count, '[0-9]+') then cast(x.count as bigint) else 0 end) from unnest(entries) as t(x)), 0) as total from d), tot as (select collection, columnName, sum(total) as stored from per group by all), rc as (select 'staff' as t, (select count(*) from staff) as n union all select 'departments', (select count(*) from departments) union all select 'salary_history', (select count(*) from salary_history)), c as (select 'departments' as table_name, 'dept_no' as column_name union all select 'departments' as table_name, 'dept_name' as column_name union all select 'departments' as table_name, 'manager_emp_no' as column_name union all select 'departments' as table_name, 'budget' as column_name union all select 'departments' as table_name, 'created_at' as column_name union all select 'departments' as table_name, 'cost_center' as column_name union all select 'salary_history' as table_name, 'emp_no' as column_name union all select 'salary_history' as table_name, 'salary' as column_name union all select 'salary_history' as table_name, 'currency' as column_name union all select 'salary_history' as table_name, 'from_date' as column_name union all select 'salary_history' as table_name, 'to_date' as column_name union all select 'salary_history' as table_name, 'changed_at' as column_name union all select 'salary_history' as table_name, 'recorded_at' as column_name union all select 'salary_history' as table_name, 'change_reason' as column_name union all select 'salary_history' as table_name, 'approved_by' as column_name union all select 'salary_history' as table_name, 'comment' as column_name union all select 'staff' as table_name, 'emp_no' as column_name union all select 'staff' as table_name, 'birth_date' as column_name union all select 'staff' as table_name, 'first_name' as column_name union all select 'staff' as table_name, 'last_name' as column_name union all select 'staff' as table_name, 'gender' as column_name union all select 'staff' as table_name, 'hire_date' as column_name union all select 'staff' as table_name, 'dept_no' as column_name union all select 'staff' as table_name, 'email' as column_name union all select 'staff' as table_name, 'job_title' as column_name union all select 'staff' as table_name, 'rating' as column_name union all select 'staff' as table_name, 'fte' as column_name union all select 'staff' as table_name, 'base_salary' as column_name union all select 'staff' as table_name, 'is_active' as column_name union all select 'staff' as table_name, 'updated_at' as column_name union all select 'staff' as table_name, 'photo_sha' as column_name union all select 'staff' as table_name, 'notes' as column_name) select collection as table_name, columnName as column_name, 'total_mismatch' as kind, null::varchar as value, cast(stored as bigint) as stored_count, n as source_count from tot join rc on rc.t = tot.collection join c on c.table_name = tot.collection and c.column_name = tot.columnName where stored <> n
