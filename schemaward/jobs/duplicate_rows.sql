-- duplicate rows
select emp_no, salary, currency, from_date, to_date, changed_at, recorded_at, change_reason, approved_by, comment, count(*) as copies from salary_history group by all having count(*) > 1
