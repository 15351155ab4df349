-- scan table partitioned
select * from salary_history
