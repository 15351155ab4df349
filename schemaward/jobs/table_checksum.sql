-- table checksum
select 'departments' as table_name, count(*) as rows, lpad(lower(hex(cast(coalesce(sum(cast(('0x' || substr(sha256((case when dept_no is null then 'N' else cast(length(dept_no) as varchar) || ':' || dept_no end) || (case when dept_name is null then 'N' else cast(length(dept_name) as varchar) || ':' || dept_name end) || (case when manager_emp_no is null then 'N' else cast(length(cast(manager_emp_no as varchar)) as varchar) || ':' || cast(manager_emp_no as varchar) end) || (case when budget is null then 'N' else cast(length(cast(budget as varchar)) as varchar) || ':' || cast(budget as varchar) end) || (case when created_at is null then 'N' else cast(length(cast((case when created_at is null then null when microsecond(created_at) % 1000000 > 500000 then date_trunc('second', created_at) + interval 1 second else date_trunc('second', created_at) end) as varchar)) as varchar) || ':' || cast((case when created_at is null then null when microsecond(created_at) % 1000000 > 500000 then date_trunc('second', created_at) + interval 1 second else date_trunc('second', created_at) end) as varchar) end) || (case when cost_center is null then 'N' else cast(length(cost_center) as varchar) || ':' || cost_center end)), 1, 16)) as ubigint)::hugeint), 0) % 18446744073709551616 as ubigint))), 16, '0') as digest from departments
union all
select 'salary_history' as table_name, count(*) as rows, lpad(lower(hex(cast(coalesce(sum(cast(('0x' || substr(sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when salary is null then 'N' else cast(length(cast(salary as varchar)) as varchar) || ':' || cast(salary as varchar) end) || (case when currency is null then 'N' else cast(length(currency) as varchar) || ':' || currency end) || (case when from_date is null then 'N' else cast(length(cast(from_date as varchar)) as varchar) || ':' || cast(from_date as varchar) end) || (case when to_date is null then 'N' else cast(length(cast(to_date as varchar)) as varchar) || ':' || cast(to_date as varchar) end) || (case when changed_at is null then 'N' else cast(length(cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar)) as varchar) || ':' || cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar) end) || (case when recorded_at is null then 'N' else cast(length(cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar)) as varchar) || ':' || cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar) end) || (case when change_reason is null then 'N' else cast(length(change_reason) as varchar) || ':' || change_reason end) || (case when approved_by is null then 'N' else cast(length(cast(approved_by as varchar)) as varchar) || ':' || cast(approved_by as varchar) end) || (case when comment is null then 'N' else cast(length(comment) as varchar) || ':' || comment end)), 1, 16)) as ubigint)::hugeint), 0) % 18446744073709551616 as ubigint))), 16, '0') as digest from salary_history
union all
select 'staff' as table_name, count(*) as rows, lpad(lower(hex(cast(coalesce(sum(cast(('0x' || substr(sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when birth_date is null then 'N' else cast(length(cast(birth_date as varchar)) as varchar) || ':' || cast(birth_date as varchar) end) || (case when first_name is null then 'N' else cast(length(first_name) as varchar) || ':' || first_name end) || (case when last_name is null then 'N' else cast(length(last_name) as varchar) || ':' || last_name end) || (case when gender is null then 'N' else cast(length(gender) as varchar) || ':' || gender end) || (case when hire_date is null then 'N' else cast(length(cast(hire_date as varchar)) as varchar) || ':' || cast(hire_date as varchar) end) || (case when dept_no is null then 'N' else cast(length(dept_no) as varchar) || ':' || dept_no end) || (case when email is null then 'N' else cast(length(email) as varchar) || ':' || email end) || (case when job_title is null then 'N' else cast(length(job_title) as varchar) || ':' || job_title end) || (case when rating is null then 'N' else cast(length(cast(rating as varchar)) as varchar) || ':' || cast(rating as varchar) end) || (case when fte is null then 'N' else cast(length(cast(fte as varchar)) as varchar) || ':' || cast(fte as varchar) end) || (case when base_salary is null then 'N' else cast(length(cast(base_salary as varchar)) as varchar) || ':' || cast(base_salary as varchar) end) || (case when is_active is null then 'N' else cast(length(cast(is_active as varchar)) as varchar) || ':' || cast(is_active as varchar) end) || (case when updated_at is null then 'N' else cast(length(cast((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end) as varchar)) as varchar) || ':' || cast((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end) as varchar) end) || (case when photo_sha is null then 'N' else cast(length(hex(photo_sha)) as varchar) || ':' || hex(photo_sha) end) || (case when notes is null then 'N' else cast(length(notes) as varchar) || ':' || notes end)), 1, 16)) as ubigint)::hugeint), 0) % 18446744073709551616 as ubigint))), 16, '0') as digest from staff
union all
select 'staff_copy' as table_name, count(*) as rows, lpad(lower(hex(cast(coalesce(sum(cast(('0x' || substr(sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when birth_date is null then 'N' else cast(length(cast(birth_date as varchar)) as varchar) || ':' || cast(birth_date as varchar) end) || (case when first_name is null then 'N' else cast(length(first_name) as varchar) || ':' || first_name end) || (case when last_name is null then 'N' else cast(length(last_name) as varchar) || ':' || last_name end) || (case when gender is null then 'N' else cast(length(gender) as varchar) || ':' || gender end) || (case when hire_date is null then 'N' else cast(length(cast(hire_date as varchar)) as varchar) || ':' || cast(hire_date as varchar) end) || (case when dept_no is null then 'N' else cast(length(dept_no) as varchar) || ':' || dept_no end) || (case when email is null then 'N' else cast(length(email) as varchar) || ':' || email end) || (case when job_title is null then 'N' else cast(length(job_title) as varchar) || ':' || job_title end) || (case when rating is null then 'N' else cast(length(cast(rating as varchar)) as varchar) || ':' || cast(rating as varchar) end) || (case when fte is null then 'N' else cast(length(cast(fte as varchar)) as varchar) || ':' || cast(fte as varchar) end) || (case when base_salary is null then 'N' else cast(length(cast(base_salary as varchar)) as varchar) || ':' || cast(base_salary as varchar) end) || (case when is_active is null then 'N' else cast(length(cast(is_active as varchar)) as varchar) || ':' || cast(is_active as varchar) end) || (case when updated_at is null then 'N' else cast(length(cast((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end) as varchar)) as varchar) || ':' || cast((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end) as varchar) end) || (case when photo_sha is null then 'N' else cast(length(hex(photo_sha)) as varchar) || ':' || hex(photo_sha) end) || (case when notes is null then 'N' else cast(length(notes) as varchar) || ':' || notes end)), 1, 16)) as ubigint)::hugeint), 0) % 18446744073709551616 as ubigint))), 16, '0') as digest from staff_copy
union all
select 'salary_history_copy' as table_name, count(*) as rows, lpad(lower(hex(cast(coalesce(sum(cast(('0x' || substr(sha256((case when emp_no is null then 'N' else cast(length(cast(emp_no as varchar)) as varchar) || ':' || cast(emp_no as varchar) end) || (case when salary is null then 'N' else cast(length(cast(salary as varchar)) as varchar) || ':' || cast(salary as varchar) end) || (case when currency is null then 'N' else cast(length(currency) as varchar) || ':' || currency end) || (case when from_date is null then 'N' else cast(length(cast(from_date as varchar)) as varchar) || ':' || cast(from_date as varchar) end) || (case when to_date is null then 'N' else cast(length(cast(to_date as varchar)) as varchar) || ':' || cast(to_date as varchar) end) || (case when changed_at is null then 'N' else cast(length(cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar)) as varchar) || ':' || cast((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as varchar) end) || (case when recorded_at is null then 'N' else cast(length(cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar)) as varchar) || ':' || cast((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as varchar) end) || (case when change_reason is null then 'N' else cast(length(change_reason) as varchar) || ':' || change_reason end) || (case when approved_by is null then 'N' else cast(length(cast(approved_by as varchar)) as varchar) || ':' || cast(approved_by as varchar) end) || (case when comment is null then 'N' else cast(length(comment) as varchar) || ':' || comment end)), 1, 16)) as ubigint)::hugeint), 0) % 18446744073709551616 as ubigint))), 16, '0') as digest from salary_history_copy
