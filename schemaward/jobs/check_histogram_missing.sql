-- check histogram missing
with c as (select 'departments' as table_name, 'dept_no' as column_name union all select 'departments' as table_name, 'dept_name' as column_name union all select 'departments' as table_name, 'manager_emp_no' as column_name union all select 'departments' as table_name, 'budget' as column_name union all select 'departments' as table_name, 'created_at' as column_name union all select 'departments' as table_name, 'cost_center' as column_name union all select 'salary_history' as table_name, 'emp_no' as column_name union all select 'salary_history' as table_name, 'salary' as column_name union all select 'salary_history' as table_name, 'currency' as column_name union all select 'salary_history' as table_name, 'from_date' as column_name union all select 'salary_history' as table_name, 'to_date' as column_name union all select 'salary_history' as table_name, 'changed_at' as column_name union all select 'salary_history' as table_name, 'recorded_at' as column_name union all select 'salary_history' as table_name, 'change_reason' as column_name union all select 'salary_history' as table_name, 'approved_by' as column_name union all select 'salary_history' as table_name, 'comment' as column_name union all select 'staff' as table_name, 'emp_no' as column_name union all select 'staff' as table_name, 'birth_date' as column_name union all select 'staff' as table_name, 'first_name' as column_name union all select 'staff' as table_name, 'last_name' as column_name union all select 'staff' as table_name, 'gender' as column_name union all select 'staff' as table_name, 'hire_date' as column_name union all select 'staff' as table_name, 'dept_no' as column_name union all select 'staff' as table_name, 'email' as column_name union all select 'staff' as table_name, 'job_title' as column_name union all select 'staff' as table_name, 'rating' as column_name union all select 'staff' as table_name, 'fte' as column_name union all select 'staff' as table_name, 'base_salary' as column_name union all select 'staff' as table_name, 'is_active' as column_name union all select 'staff' as table_name, 'updated_at' as column_name union all select 'staff' as table_name, 'photo_sha' as column_name union all select 'staff' as table_name, 'notes' as column_name), latest as (select collection, max(run_id) as run_id from histogram_docs group by collection), have as (select distinct collection, columnName from histogram_docs join latest using (collection, run_id)) select table_name, column_name, 'missing_histogram' as kind, null::varchar as value, null::bigint as stored_count, null::bigint as source_count from c where not exists (select 1 from have where have.collection = c.table_name and have.columnName = c.column_name)
