-- scan table
select * from salary_history
