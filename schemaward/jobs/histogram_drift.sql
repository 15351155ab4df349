-- histogram drift
with latest as (select collection, max(run_id) as run_id from histogram_docs group by collection), d as (select distinct collection, run_id, chunk, columnName, list_sort(entryHistograms) as entries from histogram_docs join latest using (collection, run_id)), e as (select collection, columnName, unnest(entries) as x from d), vals as (select collection, columnName, x.value as value, case when count(*) filter (where not regexp_full_match(x.count, '[0-9]+')) > 0 then null else cast(sum(try_cast(x.count as bigint)) as bigint) end as stored_count from e group by all), documented as (select distinct collection, columnName from d) select table_name, column_name, value, stored_count, current_count, current_count - stored_count as change from (select 'departments' as table_name, 'dept_no' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'departments' and v.columnName = 'dept_no') s full join (select dept_no as value, case when dept_no is null then 'N' else 'V' || dept_no end as k, count(*) as n from departments where exists (select 1 from documented where collection = 'departments' and columnName = 'dept_no') group by dept_no) cur on s.k = cur.k
union all
select 'departments' as table_name, 'dept_name' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'departments' and v.columnName = 'dept_name') s full join (select dept_name as value, case when dept_name is null then 'N' else 'V' || dept_name end as k, count(*) as n from departments where exists (select 1 from documented where collection = 'departments' and columnName = 'dept_name') group by dept_name) cur on s.k = cur.k
union all
select 'departments' as table_name, 'manager_emp_no' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) as varchar)) end as k from vals v where v.collection = 'departments' and v.columnName = 'manager_emp_no') s full join (select cast(manager_emp_no as varchar) as value, case when manager_emp_no is null then 'N' else 'V' || cast(manager_emp_no as varchar) end as k, count(*) as n from departments where exists (select 1 from documented where collection = 'departments' and columnName = 'manager_emp_no') group by manager_emp_no) cur on s.k = cur.k
union all
select 'departments' as table_name, 'budget' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(v.value as DECIMAL(14,2)) end) as varchar)) end as k from vals v where v.collection = 'departments' and v.columnName = 'budget') s full join (select cast(budget as varchar) as value, case when budget is null then 'N' else 'V' || cast(budget as varchar) end as k, count(*) as n from departments where exists (select 1 from documented where collection = 'departments' and columnName = 'budget') group by budget) cur on s.k = cur.k
union all
select 'departments' as table_name, 'created_at' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) as varchar)) end as k from vals v where v.collection = 'departments' and v.columnName = 'created_at') s full join (select cast(created_at as varchar) as value, case when created_at is null then 'N' else 'V' || cast(created_at as varchar) end as k, count(*) as n from departments where exists (select 1 from documented where collection = 'departments' and columnName = 'created_at') group by created_at) cur on s.k = cur.k
union all
select 'departments' as table_name, 'cost_center' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'departments' and v.columnName = 'cost_center') s full join (select cost_center as value, case when cost_center is null then 'N' else 'V' || cost_center end as k, count(*) as n from departments where exists (select 1 from documented where collection = 'departments' and columnName = 'cost_center') group by cost_center) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'emp_no' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) as varchar)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'emp_no') s full join (select cast(emp_no as varchar) as value, case when emp_no is null then 'N' else 'V' || cast(emp_no as varchar) end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'emp_no') group by emp_no) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'salary' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) as varchar)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'salary') s full join (select cast(salary as varchar) as value, case when salary is null then 'N' else 'V' || cast(salary as varchar) end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'salary') group by salary) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'currency' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'currency') s full join (select currency as value, case when currency is null then 'N' else 'V' || currency end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'currency') group by currency) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'from_date' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) as varchar)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'from_date') s full join (select cast(from_date as varchar) as value, case when from_date is null then 'N' else 'V' || cast(from_date as varchar) end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'from_date') group by from_date) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'to_date' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) as varchar)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'to_date') s full join (select cast(to_date as varchar) as value, case when to_date is null then 'N' else 'V' || cast(to_date as varchar) end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'to_date') group by to_date) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'changed_at' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) as varchar)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'changed_at') s full join (select cast(changed_at as varchar) as value, case when changed_at is null then 'N' else 'V' || cast(changed_at as varchar) end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'changed_at') group by changed_at) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'recorded_at' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) as varchar)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'recorded_at') s full join (select cast(recorded_at as varchar) as value, case when recorded_at is null then 'N' else 'V' || cast(recorded_at as varchar) end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'recorded_at') group by recorded_at) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'change_reason' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'change_reason') s full join (select change_reason as value, case when change_reason is null then 'N' else 'V' || change_reason end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'change_reason') group by change_reason) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'approved_by' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) as varchar)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'approved_by') s full join (select cast(approved_by as varchar) as value, case when approved_by is null then 'N' else 'V' || cast(approved_by as varchar) end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'approved_by') group by approved_by) cur on s.k = cur.k
union all
select 'salary_history' as table_name, 'comment' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'salary_history' and v.columnName = 'comment') s full join (select comment as value, case when comment is null then 'N' else 'V' || comment end as k, count(*) as n from salary_history where exists (select 1 from documented where collection = 'salary_history' and columnName = 'comment') group by comment) cur on s.k = cur.k
union all
select 'staff' as table_name, 'emp_no' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[+-]?[0-9]+') then try_cast(v.value as BIGINT) end) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'emp_no') s full join (select cast(emp_no as varchar) as value, case when emp_no is null then 'N' else 'V' || cast(emp_no as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'emp_no') group by emp_no) cur on s.k = cur.k
union all
select 'staff' as table_name, 'birth_date' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'birth_date') s full join (select cast(birth_date as varchar) as value, case when birth_date is null then 'N' else 'V' || cast(birth_date as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'birth_date') group by birth_date) cur on s.k = cur.k
union all
select 'staff' as table_name, 'first_name' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'staff' and v.columnName = 'first_name') s full join (select first_name as value, case when first_name is null then 'N' else 'V' || first_name end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'first_name') group by first_name) cur on s.k = cur.k
union all
select 'staff' as table_name, 'last_name' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'staff' and v.columnName = 'last_name') s full join (select last_name as value, case when last_name is null then 'N' else 'V' || last_name end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'last_name') group by last_name) cur on s.k = cur.k
union all
select 'staff' as table_name, 'gender' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'staff' and v.columnName = 'gender') s full join (select gender as value, case when gender is null then 'N' else 'V' || gender end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'gender') group by gender) cur on s.k = cur.k
union all
select 'staff' as table_name, 'hire_date' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(v.value as date) end) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'hire_date') s full join (select cast(hire_date as varchar) as value, case when hire_date is null then 'N' else 'V' || cast(hire_date as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'hire_date') group by hire_date) cur on s.k = cur.k
union all
select 'staff' as table_name, 'dept_no' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'staff' and v.columnName = 'dept_no') s full join (select dept_no as value, case when dept_no is null then 'N' else 'V' || dept_no end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'dept_no') group by dept_no) cur on s.k = cur.k
union all
select 'staff' as table_name, 'email' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'staff' and v.columnName = 'email') s full join (select email as value, case when email is null then 'N' else 'V' || email end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'email') group by email) cur on s.k = cur.k
union all
select 'staff' as table_name, 'job_title' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'staff' and v.columnName = 'job_title') s full join (select job_title as value, case when job_title is null then 'N' else 'V' || job_title end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'job_title') group by job_title) cur on s.k = cur.k
union all
select 'staff' as table_name, 'rating' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((try_cast(v.value as FLOAT)) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'rating') s full join (select cast(rating as varchar) as value, case when rating is null then 'N' else 'V' || cast(rating as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'rating') group by rating) cur on s.k = cur.k
union all
select 'staff' as table_name, 'fte' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((try_cast(v.value as DOUBLE)) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'fte') s full join (select cast(fte as varchar) as value, case when fte is null then 'N' else 'V' || cast(fte as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'fte') group by fte) cur on s.k = cur.k
union all
select 'staff' as table_name, 'base_salary' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(v.value as DECIMAL(12,2)) end) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'base_salary') s full join (select cast(base_salary as varchar) as value, case when base_salary is null then 'N' else 'V' || cast(base_salary as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'base_salary') group by base_salary) cur on s.k = cur.k
union all
select 'staff' as table_name, 'is_active' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when lower(v.value) in ('true', '1') then true when lower(v.value) in ('false', '0') then false end) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'is_active') s full join (select cast(is_active as varchar) as value, case when is_active is null then 'N' else 'V' || cast(is_active as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'is_active') group by is_active) cur on s.k = cur.k
union all
select 'staff' as table_name, 'updated_at' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (cast((case when regexp_full_match(v.value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(v.value as timestamp) end) as varchar)) end as k from vals v where v.collection = 'staff' and v.columnName = 'updated_at') s full join (select cast(updated_at as varchar) as value, case when updated_at is null then 'N' else 'V' || cast(updated_at as varchar) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'updated_at') group by updated_at) cur on s.k = cur.k
union all
select 'staff' as table_name, 'photo_sha' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || (hex((case when regexp_full_match(v.value, '([0-9a-fA-F]{2})*') then unhex(v.value) end))) end as k from vals v where v.collection = 'staff' and v.columnName = 'photo_sha') s full join (select hex(photo_sha) as value, case when photo_sha is null then 'N' else 'V' || hex(photo_sha) end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'photo_sha') group by photo_sha) cur on s.k = cur.k
union all
select 'staff' as table_name, 'notes' as column_name, coalesce(s.value, cur.value) as value, case when s.k is not null or s.value is not null then s.stored_count else 0 end as stored_count, coalesce(cur.n, 0) as current_count from (select v.value, v.stored_count, case when v.value = 'null' then 'N' else 'V' || ((v.value)) end as k from vals v where v.collection = 'staff' and v.columnName = 'notes') s full join (select notes as value, case when notes is null then 'N' else 'V' || notes end as k, count(*) as n from staff where exists (select 1 from documented where collection = 'staff' and columnName = 'notes') group by notes) cur on s.k = cur.k) where stored_count is distinct from current_count
