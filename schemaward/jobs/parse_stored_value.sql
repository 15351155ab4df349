-- parse stored value
with latest as (select max(run_id) as run_id from histogram_docs where collection = 'staff'), pairs as (select distinct columnName as column_name, x.value as value from (select columnName, unnest(entryHistograms) as x from histogram_docs where collection = 'staff' and run_id = (select run_id from latest))) select column_name, value, case when value = 'null' then 'null' when (case when regexp_full_match(value, '[+-]?[0-9]+') then try_cast(value as BIGINT) end) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((case when regexp_full_match(value, '[+-]?[0-9]+') then try_cast(value as BIGINT) end) as varchar) end as parsed from pairs where column_name = 'emp_no'
union all
select column_name, value, case when value = 'null' then 'null' when (case when regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(value as date) end) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((case when regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(value as date) end) as varchar) end as parsed from pairs where column_name = 'birth_date'
union all
select column_name, value, case when value = 'null' then 'null' when (value) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then (value) end as parsed from pairs where column_name = 'first_name'
union all
select column_name, value, case when value = 'null' then 'null' when (value) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then (value) end as parsed from pairs where column_name = 'last_name'
union all
select column_name, value, case when value = 'null' then 'null' when (value) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then (value) end as parsed from pairs where column_name = 'gender'
union all
select column_name, value, case when value = 'null' then 'null' when (case when regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(value as date) end) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((case when regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(value as date) end) as varchar) end as parsed from pairs where column_name = 'hire_date'
union all
select column_name, value, case when value = 'null' then 'null' when (value) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then (value) end as parsed from pairs where column_name = 'dept_no'
union all
select column_name, value, case when value = 'null' then 'null' when (value) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then (value) end as parsed from pairs where column_name = 'email'
union all
select column_name, value, case when value = 'null' then 'null' when (value) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then (value) end as parsed from pairs where column_name = 'job_title'
union all
select column_name, value, case when value = 'null' then 'null' when (try_cast(value as FLOAT)) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((try_cast(value as FLOAT)) as varchar) end as parsed from pairs where column_name = 'rating'
union all
select column_name, value, case when value = 'null' then 'null' when (try_cast(value as DOUBLE)) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((try_cast(value as DOUBLE)) as varchar) end as parsed from pairs where column_name = 'fte'
union all
select column_name, value, case when value = 'null' then 'null' when (case when regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(value as DECIMAL(12,2)) end) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((case when regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') then try_cast(value as DECIMAL(12,2)) end) as varchar) end as parsed from pairs where column_name = 'base_salary'
union all
select column_name, value, case when value = 'null' then 'null' when (case when lower(value) in ('true', '1') then true when lower(value) in ('false', '0') then false end) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((case when lower(value) in ('true', '1') then true when lower(value) in ('false', '0') then false end) as varchar) end as parsed from pairs where column_name = 'is_active'
union all
select column_name, value, case when value = 'null' then 'null' when (case when regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(value as timestamp) end) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then cast((case when regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') then try_cast(value as timestamp) end) as varchar) end as parsed from pairs where column_name = 'updated_at'
union all
select column_name, value, case when value = 'null' then 'null' when (case when regexp_full_match(value, '([0-9a-fA-F]{2})*') then unhex(value) end) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then hex((case when regexp_full_match(value, '([0-9a-fA-F]{2})*') then unhex(value) end)) end as parsed from pairs where column_name = 'photo_sha'
union all
select column_name, value, case when value = 'null' then 'null' when (value) is not null then 'ok' else 'unparsable' end as status, case when value <> 'null' then (value) end as parsed from pairs where column_name = 'notes'
