-- verify histograms compat
with ranked as (select *, row_number() over (partition by collection, columnName order by written_at, oid) as rk from histogram_docs where collection in ('departments', 'salary_history', 'staff')), first_docs as (select * from ranked where rk = 1), entries as (select collection, columnName, x.value as value, case when regexp_full_match(x.count, '[0-9]+') then try_cast(x.count as bigint) end as stored_count from (select collection, columnName, unnest(entryHistograms) as x from first_docs)), rc as (select 'staff' as t, (select count(*) from staff) as n union all select 'departments', (select count(*) from departments) union all select 'salary_history', (select count(*) from salary_history)), cols as (select 'departments' as table_name, 'dept_no' as column_name union all select 'departments' as table_name, 'dept_name' as column_name union all select 'departments' as table_name, 'manager_emp_no' as column_name union all select 'departments' as table_name, 'budget' as column_name union all select 'departments' as table_name, 'created_at' as column_name union all select 'departments' as table_name, 'cost_center' as column_name union all select 'salary_history' as table_name, 'emp_no' as column_name union all select 'salary_history' as table_name, 'salary' as column_name union all select 'salary_history' as table_name, 'currency' as column_name union all select 'salary_history' as table_name, 'from_date' as column_name union all select 'salary_history' as table_name, 'to_date' as column_name union all select 'salary_history' as table_name, 'changed_at' as column_name union all select 'salary_history' as table_name, 'recorded_at' as column_name union all select 'salary_history' as table_name, 'change_reason' as column_name union all select 'salary_history' as table_name, 'approved_by' as column_name union all select 'salary_history' as table_name, 'comment' as column_name union all select 'staff' as table_name, 'emp_no' as column_name union all select 'staff' as table_name, 'birth_date' as column_name union all select 'staff' as table_name, 'first_name' as column_name union all select 'staff' as table_name, 'last_name' as column_name union all select 'staff' as table_name, 'gender' as column_name union all select 'staff' as table_name, 'hire_date' as column_name union all select 'staff' as table_name, 'dept_no' as column_name union all select 'staff' as table_name, 'email' as column_name union all select 'staff' as table_name, 'job_title' as column_name union all select 'staff' as table_name, 'rating' as column_name union all select 'staff' as table_name, 'fte' as column_name union all select 'staff' as table_name, 'base_salary' as column_name union all select 'staff' as table_name, 'is_active' as column_name union all select 'staff' as table_name, 'updated_at' as column_name union all select 'staff' as table_name, 'photo_sha' as column_name union all select 'staff' as table_name, 'notes' as column_name) select * from (select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from departments where dept_no is null) else (select count(*) from departments where dept_no = e.value) end as source_count from entries e where e.collection = 'departments' and e.columnName = 'dept_no'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from departments where dept_name is null) else (select count(*) from departments where dept_name = e.value) end as source_count from entries e where e.collection = 'departments' and e.columnName = 'dept_name'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from departments where manager_emp_no is null) else (select count(*) from departments where manager_emp_no = case when regexp_full_match(e.value, '[+-]?[0-9]+') then try_cast(e.value as BIGINT) end) end as source_count from entries e where e.collection = 'departments' and e.columnName = 'manager_emp_no'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from departments where budget is null) else (select count(*) from departments where budget = case when regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(e.value as DECIMAL(14,2)) end) end as source_count from entries e where e.collection = 'departments' and e.columnName = 'budget'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from departments where created_at is null) else (select count(*) from departments where created_at = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(e.value as timestamp) end) end as source_count from entries e where e.collection = 'departments' and e.columnName = 'created_at'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from departments where cost_center is null) else (select count(*) from departments where cost_center = e.value) end as source_count from entries e where e.collection = 'departments' and e.columnName = 'cost_center'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where emp_no is null) else (select count(*) from salary_history where emp_no = case when regexp_full_match(e.value, '[+-]?[0-9]+') then try_cast(e.value as BIGINT) end) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'emp_no'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where salary is null) else (select count(*) from salary_history where salary = case when regexp_full_match(e.value, '[+-]?[0-9]+') then try_cast(e.value as BIGINT) end) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'salary'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where currency is null) else (select count(*) from salary_history where currency = e.value) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'currency'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where from_date is null) else (select count(*) from salary_history where from_date = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(e.value as date) end) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'from_date'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where to_date is null) else (select count(*) from salary_history where to_date = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(e.value as date) end) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'to_date'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where changed_at is null) else (select count(*) from salary_history where changed_at = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(e.value as timestamp) end) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'changed_at'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where recorded_at is null) else (select count(*) from salary_history where recorded_at = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(e.value as timestamp) end) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'recorded_at'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where change_reason is null) else (select count(*) from salary_history where change_reason = e.value) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'change_reason'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where approved_by is null) else (select count(*) from salary_history where approved_by = case when regexp_full_match(e.value, '[+-]?[0-9]+') then try_cast(e.value as BIGINT) end) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'approved_by'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from salary_history where comment is null) else (select count(*) from salary_history where comment = e.value) end as source_count from entries e where e.collection = 'salary_history' and e.columnName = 'comment'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where emp_no is null) else (select count(*) from staff where emp_no = case when regexp_full_match(e.value, '[+-]?[0-9]+') then try_cast(e.value as BIGINT) end) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'emp_no'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where birth_date is null) else (select count(*) from staff where birth_date = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(e.value as date) end) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'birth_date'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where first_name is null) else (select count(*) from staff where first_name = e.value) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'first_name'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where last_name is null) else (select count(*) from staff where last_name = e.value) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'last_name'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where gender is null) else (select count(*) from staff where gender = e.value) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'gender'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where hire_date is null) else (select count(*) from staff where hire_date = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(e.value as date) end) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'hire_date'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where dept_no is null) else (select count(*) from staff where dept_no = e.value) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'dept_no'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where email is null) else (select count(*) from staff where email = e.value) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'email'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where job_title is null) else (select count(*) from staff where job_title = e.value) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'job_title'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where rating is null) else (select count(*) from staff where rating = try_cast(e.value as FLOAT)) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'rating'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where fte is null) else (select count(*) from staff where fte = try_cast(e.value as DOUBLE)) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'fte'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where base_salary is null) else (select count(*) from staff where base_salary = case when regexp_full_match(e.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(e.value as DECIMAL(12,2)) end) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'base_salary'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where is_active is null) else (select count(*) from staff where is_active = case when lower(e.value) in ('true', '1') then true when lower(e.value) in ('false', '0') then false end) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'is_active'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where updated_at is null) else (select count(*) from staff where updated_at = case when regexp_full_match(e.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(e.value as timestamp) end) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'updated_at'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where photo_sha is null) else (select count(*) from staff where photo_sha = case when regexp_full_match(e.value, '([0-9a-fA-F]{2})*') then unhex(e.value) end) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'photo_sha'
union all
select e.collection as table_name, e.columnName as column_name, 'count_mismatch' as kind, e.value, e.stored_count, case when e.value = 'null' then (select count(*) from staff where notes is null) else (select count(*) from staff where notes = e.value) end as source_count from entries e where e.collection = 'staff' and e.columnName = 'notes') where stored_count is distinct from source_count
union all
select d.collection, d.columnName, 'total_mismatch', null, cast(coalesce((select sum(case when regexp_full_match(x.count, '[0-9]+') then cast(x.count as bigint) else 0 end) from unnest(d.entryHistograms) as t(x)), 0) as bigint) as s, rc.n from first_docs d join rc on rc.t = d.collection join cols on cols.table_name = d.collection and cols.column_name = d.columnName where coalesce((select sum(case when regexp_full_match(x.count, '[0-9]+') then cast(x.count as bigint) else 0 end) from unnest(d.entryHistograms) as t(x)), 0) <> rc.n
union all
select table_name, column_name, 'missing_histogram', null, null, null from cols where not exists (select 1 from first_docs d where d.collection = cols.table_name and d.columnName = cols.column_name)
