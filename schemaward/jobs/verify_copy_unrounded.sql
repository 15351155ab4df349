-- verify copy unrounded
select 'salary_history' as table_name, kind, row_id, surplus from (with s as (select emp_no as id, sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when salary is null then 'N' else cast(length(cast(salary as varchar)) as varchar) || ':' || cast(salary as varchar) end) || (case when currency is null then 'N' else cast(length(currency) as varchar) || ':' || currency end) || (case when from_date is null then 'N' else cast(length(cast(from_date as varchar)) as varchar) || ':' || cast(from_date as varchar) end) || (case when to_date is null then 'N' else cast(length(cast(to_date as varchar)) as varchar) || ':' || cast(to_date as varchar) end) || (case when changed_at is null then 'N' else cast(length(cast(changed_at as varchar)) as varchar) || ':' || cast(changed_at as varchar) end) || (case when recorded_at is null then 'N' else cast(length(cast(recorded_at as varchar)) as varchar) || ':' || cast(recorded_at as varchar) end) || (case when change_reason is null then 'N' else cast(length(change_reason) as varchar) || ':' || change_reason end) || (case when approved_by is null then 'N' else cast(length(cast(approved_by as varchar)) as varchar) || ':' || cast(approved_by as varchar) end) || (case when comment is null then 'N' else cast(length(comment) as varchar) || ':' || comment end)) as fp from salary_history), c as (select emp_no as id, sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when salary is null then 'N' else cast(length(cast(salary as varchar)) as varchar) || ':' || cast(salary as varchar) end) || (case when currency is null then 'N' else cast(length(currency) as varchar) || ':' || currency end) || (case when from_date is null then 'N' else cast(length(cast(from_date as varchar)) as varchar) || ':' || cast(from_date as varchar) end) || (case when to_date is null then 'N' else cast(length(cast(to_date as varchar)) as varchar) || ':' || cast(to_date as varchar) end) || (case when changed_at is null then 'N' else cast(length(cast(changed_at as varchar)) as varchar) || ':' || cast(changed_at as varchar) end) || (case when recorded_at is null then 'N' else cast(length(cast(recorded_at as varchar)) as varchar) || ':' || cast(recorded_at as varchar) end) || (case when change_reason is null then 'N' else cast(length(change_reason) as varchar) || ':' || change_reason end) || (case when approved_by is null then 'N' else cast(length(cast(approved_by as varchar)) as varchar) || ':' || cast(approved_by as varchar) end) || (case when comment is null then 'N' else cast(length(comment) as varchar) || ':' || comment end)) as fp from salary_history_copy), sc as (select fp, count(*) as n, max(id) as id from s group by fp), tc as (select fp, count(*) as n, max(id) as id from c group by fp) select case when coalesce(sc.n,0) > coalesce(tc.n,0) then 'source_only' else 'target_only' end as kind, cast(case when coalesce(sc.n,0) > coalesce(tc.n,0) then sc.id else tc.id end as varchar) as row_id, abs(coalesce(sc.n,0) - coalesce(tc.n,0)) as surplus from sc full join tc using (fp) where coalesce(sc.n,0) <> coalesce(tc.n,0))
union all
select 'staff' as table_name, kind, row_id, surplus from (with s as (select emp_no as id, sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when birth_date is null then 'N' else cast(length(cast(birth_date as varchar)) as varchar) || ':' || cast(birth_date as varchar) end) || (case when first_name is null then 'N' else cast(length(first_name) as varchar) || ':' || first_name end) || (case when last_name is null then 'N' else cast(length(last_name) as varchar) || ':' || last_name end) || (case when gender is null then 'N' else cast(length(gender) as varchar) || ':' || gender end) || (case when hire_date is null then 'N' else cast(length(cast(hire_date as varchar)) as varchar) || ':' || cast(hire_date as varchar) end) || (case when dept_no is null then 'N' else cast(length(dept_no) as varchar) || ':' || dept_no end) || (case when email is null then 'N' else cast(length(email) as varchar) || ':' || email end) || (case when job_title is null then 'N' else cast(length(job_title) as varchar) || ':' || job_title end) || (case when rating is null then 'N' else cast(length(cast(rating as varchar)) as varchar) || ':' || cast(rating as varchar) end) || (case when fte is null then 'N' else cast(length(cast(fte as varchar)) as varchar) || ':' || cast(fte as varchar) end) || (case when base_salary is null then 'N' else cast(length(cast(base_salary as varchar)) as varchar) || ':' || cast(base_salary as varchar) end) || (case when is_active is null then 'N' else cast(length(cast(is_active as varchar)) as varchar) || ':' || cast(is_active as varchar) end) || (case when updated_at is null then 'N' else cast(length(cast(updated_at as varchar)) as varchar) || ':' || cast(updated_at as varchar) end) || (case when photo_sha is null then 'N' else cast(length(hex(photo_sha)) as varchar) || ':' || hex(photo_sha) end) || (case when notes is null then 'N' else cast(length(notes) as varchar) || ':' || notes end)) as fp from staff), c as (select emp_no as id, sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when birth_date is null then 'N' else cast(length(cast(birth_date as varchar)) as varchar) || ':' || cast(birth_date as varchar) end) || (case when first_name is null then 'N' else cast(length(first_name) as varchar) || ':' || first_name end) || (case when last_name is null then 'N' else cast(length(last_name) as varchar) || ':' || last_name end) || (case when gender is null then 'N' else cast(length(gender) as varchar) || ':' || gender end) || (case when hire_date is null then 'N' else cast(length(cast(hire_date as varchar)) as varchar) || ':' || cast(hire_date as varchar) end) || (case when dept_no is null then 'N' else cast(length(dept_no) as varchar) || ':' || dept_no end) || (case when email is null then 'N' else cast(length(email) as varchar) || ':' || email end) || (case when job_title is null then 'N' else cast(length(job_title) as varchar) || ':' || job_title end) || (case when rating is null then 'N' else cast(length(cast(rating as varchar)) as varchar) || ':' || cast(rating as varchar) end) || (case when fte is null then 'N' else cast(length(cast(fte as varchar)) as varchar) || ':' || cast(fte as varchar) end) || (case when base_salary is null then 'N' else cast(length(cast(base_salary as varchar)) as varchar) || ':' || cast(base_salary as varchar) end) || (case when is_active is null then 'N' else cast(length(cast(is_active as varchar)) as varchar) || ':' || cast(is_active as varchar) end) || (case when updated_at is null then 'N' else cast(length(cast(updated_at as varchar)) as varchar) || ':' || cast(updated_at as varchar) end) || (case when photo_sha is null then 'N' else cast(length(hex(photo_sha)) as varchar) || ':' || hex(photo_sha) end) || (case when notes is null then 'N' else cast(length(notes) as varchar) || ':' || notes end)) as fp from staff_copy), sc as (select fp, count(*) as n, max(id) as id from s group by fp), tc as (select fp, count(*) as n, max(id) as id from c group by fp) select case when coalesce(sc.n,0) > coalesce(tc.n,0) then 'source_only' else 'target_only' end as kind, cast(case when coalesce(sc.n,0) > coalesce(tc.n,0) then sc.id else tc.id end as varchar) as row_id, abs(coalesce(sc.n,0) - coalesce(tc.n,0)) as surplus from sc full join tc using (fp) where coalesce(sc.n,0) <> coalesce(tc.n,0))
union all
select 'departments', 'missing_table', null, null
