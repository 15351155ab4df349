-- check histogram counts
select table_name, column_name, 'count_mismatch' as kind, value, stored_count, source_count from (with latest as (select collection, max(run_id) as run_id from histogram_docs group by collection), d as (select distinct collection, run_id, chunk, columnName, list_sort(entryHistograms) as entries from histogram_docs join latest using (collection, run_id)), e as (select collection, columnName, unnest(entries) as x from d), vals as (select collection, columnName, x.value as value, case when count(*) filter (where not regexp_full_match(x.count, '[0-9]+')) > 0 then null else cast(sum(try_cast(x.count as bigint)) as bigint) end as stored_count from e group by all) select 'staff' as table_name, 'emp_no' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where emp_no is null) else (select count(*) from staff where emp_no = case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'emp_no'
union all
select 'staff' as table_name, 'birth_date' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where birth_date is null) else (select count(*) from staff where birth_date = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'birth_date'
union all
select 'staff' as table_name, 'first_name' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where first_name is null) else (select count(*) from staff where first_name = v.value) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'first_name'
union all
select 'staff' as table_name, 'last_name' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where last_name is null) else (select count(*) from staff where last_name = v.value) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'last_name'
union all
select 'staff' as table_name, 'gender' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where gender is null) else (select count(*) from staff where gender = v.value) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'gender'
union all
select 'staff' as table_name, 'hire_date' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where hire_date is null) else (select count(*) from staff where hire_date = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'hire_date'
union all
select 'staff' as table_name, 'dept_no' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where dept_no is null) else (select count(*) from staff where dept_no = v.value) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'dept_no'
union all
select 'staff' as table_name, 'email' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where email is null) else (select count(*) from staff where email = v.value) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'email'
union all
select 'staff' as table_name, 'job_title' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where job_title is null) else (select count(*) from staff where job_title = v.value) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'job_title'
union all
select 'staff' as table_name, 'rating' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where rating is null) else (select count(*) from staff where rating = try_cast(v.value as FLOAT)) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'rating'
union all
select 'staff' as table_name, 'fte' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where fte is null) else (select count(*) from staff where fte = try_cast(v.value as DOUBLE)) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'fte'
union all
select 'staff' as table_name, 'base_salary' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where base_salary is null) else (select count(*) from staff where base_salary = case when regexp_full_match(v.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(v.value as DECIMAL(12,2)) end) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'base_salary'
union all
select 'staff' as table_name, 'is_active' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where is_active is null) else (select count(*) from staff where is_active = case when lower(v.value) in ('true', '1') then true when lower(v.value) in ('false', '0') then false end) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'is_active'
union all
select 'staff' as table_name, 'updated_at' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where updated_at is null) else (select count(*) from staff where updated_at = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'updated_at'
union all
select 'staff' as table_name, 'photo_sha' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where photo_sha is null) else (select count(*) from staff where photo_sha = case when regexp_full_match(v.value, '([0-9a-fA-F]{2})*') then unhex(v.value) end) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'photo_sha'
union all
select 'staff' as table_name, 'notes' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from staff where notes is null) else (select count(*) from staff where notes = v.value) end as source_count from vals v where v.collection = 'staff' and v.columnName = 'notes'
union all
select 'departments' as table_name, 'dept_no' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from departments where dept_no is null) else (select count(*) from departments where dept_no = v.value) end as source_count from vals v where v.collection = 'departments' and v.columnName = 'dept_no'
union all
select 'departments' as table_name, 'dept_name' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from departments where dept_name is null) else (select count(*) from departments where dept_name = v.value) end as source_count from vals v where v.collection = 'departments' and v.columnName = 'dept_name'
union all
select 'departments' as table_name, 'manager_emp_no' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from departments where manager_emp_no is null) else (select count(*) from departments where manager_emp_no = case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) end as source_count from vals v where v.collection = 'departments' and v.columnName = 'manager_emp_no'
union all
select 'departments' as table_name, 'budget' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from departments where budget is null) else (select count(*) from departments where budget = case when regexp_full_match(v.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(v.value as DECIMAL(14,2)) end) end as source_count from vals v where v.collection = 'departments' and v.columnName = 'budget'
union all
select 'departments' as table_name, 'created_at' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from departments where created_at is null) else (select count(*) from departments where created_at = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) end as source_count from vals v where v.collection = 'departments' and v.columnName = 'created_at'
union all
select 'departments' as table_name, 'cost_center' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from departments where cost_center is null) else (select count(*) from departments where cost_center = v.value) end as source_count from vals v where v.collection = 'departments' and v.columnName = 'cost_center'
union all
select 'salary_history' as table_name, 'emp_no' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where emp_no is null) else (select count(*) from salary_history where emp_no = case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'emp_no'
union all
select 'salary_history' as table_name, 'salary' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where salary is null) else (select count(*) from salary_history where salary = case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'salary'
union all
select 'salary_history' as table_name, 'currency' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where currency is null) else (select count(*) from salary_history where currency = v.value) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'currency'
union all
select 'salary_history' as table_name, 'from_date' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where from_date is null) else (select count(*) from salary_history where from_date = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'from_date'
union all
select 'salary_history' as table_name, 'to_date' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where to_date is null) else (select count(*) from salary_history where to_date = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'to_date'
union all
select 'salary_history' as table_name, 'changed_at' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where changed_at is null) else (select count(*) from salary_history where changed_at = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'changed_at'
union all
select 'salary_history' as table_name, 'recorded_at' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where recorded_at is null) else (select count(*) from salary_history where recorded_at = case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'recorded_at'
union all
select 'salary_history' as table_name, 'change_reason' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where change_reason is null) else (select count(*) from salary_history where change_reason = v.value) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'change_reason'
union all
select 'salary_history' as table_name, 'approved_by' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where approved_by is null) else (select count(*) from salary_history where approved_by = case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'approved_by'
union all
select 'salary_history' as table_name, 'comment' as column_name, v.value, v.stored_count, case when v.value = 'null' then (select count(*) from salary_history where comment is null) else (select count(*) from salary_history where comment = v.value) end as source_count from vals v where v.collection = 'salary_history' and v.columnName = 'comment') where stored_count is distinct from source_count
