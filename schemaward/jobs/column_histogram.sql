-- column histogram
select dept_no as value, count(*) as count from staff group by dept_no
