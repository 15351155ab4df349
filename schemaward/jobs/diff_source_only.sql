-- diff source only
with s as (select emp_no, sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when salary is null then 'N' else cast(length(cast(salary as varchar)) as varchar) || ':' || cast(salary as varchar) end) || (case when currency is null then 'N' else cast(length(currency) as varchar) || ':' || currency end) || (case when from_date is null then 'N' else cast(length(cast(from_date as varchar)) as varchar) || ':' || cast(from_date as varchar) end) || (case when to_date is null then 'N' else cast(length(cast(to_date as varchar)) as varchar) || ':' || cast(to_date as varchar) end) || (case when changed_at is null then 'N' else cast(length(cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar)) as varchar) || ':' || cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar) end) || (case when recorded_at is null then 'N' else cast(length(cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar)) as varchar) || ':' || cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar) end) || (case when change_reason is null then 'N' else cast(length(change_reason) as varchar) || ':' || change_reason end) || (case when approved_by is null then 'N' else cast(length(cast(approved_by as varchar)) as varchar) || ':' || cast(approved_by as varchar) end) || (case when comment is null then 'N' else cast(length(comment) as varchar) || ':' || comment end)) as fp from salary_history), t as (select emp_no, sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when salary is null then 'N' else cast(length(cast(salary as varchar)) as varchar) || ':' || cast(salary as varchar) end) || (case when currency is null then 'N' else cast(length(currency) as varchar) || ':' || currency end) || (case when from_date is null then 'N' else cast(length(cast(from_date as varchar)) as varchar) || ':' || cast(from_date as varchar) end) || (case when to_date is null then 'N' else cast(length(cast(to_date as varchar)) as varchar) || ':' || cast(to_date as varchar) end) || (case when changed_at is null then 'N' else cast(length(cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar)) as varchar) || ':' || cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar) end) || (case when recorded_at is null then 'N' else cast(length(cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar)) as varchar) || ':' || cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar) end) || (case when change_reason is null then 'N' else cast(length(change_reason) as varchar) || ':' || change_reason end) || (case when approved_by is null then 'N' else cast(length(cast(approved_by as varchar)) as varchar) || ':' || cast(approved_by as varchar) end) || (case when comment is null then 'N' else cast(length(comment) as varchar) || ':' || comment end)) as fp from salary_history_copy), sc as (select fp, count(*) as n, max(emp_no) as id from s group by fp), tc as (select fp, count(*) as n, max(emp_no) as id from t group by fp) select sc.fp as fingerprint, cast(sc.id as varchar) as row_id, sc.n - coalesce(tc.n, 0) as surplus from sc left join tc using (fp) where sc.n > coalesce(tc.n, 0)
