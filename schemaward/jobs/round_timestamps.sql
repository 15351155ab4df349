-- round timestamps
select emp_no, salary, currency, from_date, to_date, (case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end) as changed_at, (case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end) as recorded_at, change_reason, approved_by, comment from salary_history
