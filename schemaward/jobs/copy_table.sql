-- copy table
select * from staff
