-- histogram documents
select columnName, list({'value': value, 'count': count} order by value asc nulls first, count asc) as entryHistograms from (select 'emp_no' as columnName, cast(emp_no as varchar) as value, count(*) as count from staff group by emp_no
union all
select 'birth_date' as columnName, cast(birth_date as varchar) as value, count(*) as count from staff group by birth_date
union all
select 'first_name' as columnName, first_name as value, count(*) as count from staff group by first_name
union all
select 'last_name' as columnName, last_name as value, count(*) as count from staff group by last_name
union all
select 'gender' as columnName, gender as value, count(*) as count from staff group by gender
union all
select 'hire_date' as columnName, cast(hire_date as varchar) as value, count(*) as count from staff group by hire_date
union all
select 'dept_no' as columnName, dept_no as value, count(*) as count from staff group by dept_no
union all
select 'email' as columnName, email as value, count(*) as count from staff group by email
union all
select 'job_title' as columnName, job_title as value, count(*) as count from staff group by job_title
union all
select 'rating' as columnName, cast(rating as varchar) as value, count(*) as count from staff group by rating
union all
select 'fte' as columnName, cast(fte as varchar) as value, count(*) as count from staff group by fte
union all
select 'base_salary' as columnName, cast(base_salary as varchar) as value, count(*) as count from staff group by base_salary
union all
select 'is_active' as columnName, cast(is_active as varchar) as value, count(*) as count from staff group by is_active
union all
select 'updated_at' as columnName, cast(updated_at as varchar) as value, count(*) as count from staff group by updated_at
union all
select 'photo_sha' as columnName, hex(photo_sha) as value, count(*) as count from staff group by photo_sha
union all
select 'notes' as columnName, notes as value, count(*) as count from staff group by notes) group by columnName
