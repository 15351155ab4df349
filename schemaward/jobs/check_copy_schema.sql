-- check copy schema
with c as (select table_name, column_name, case when data_type = 'BIGINT' then 'bigint' when data_type = 'INTEGER' then 'int' when data_type = 'VARCHAR' then 'string' when data_type = 'DATE' then 'date' when data_type = 'FLOAT' then 'float' when data_type = 'DOUBLE' then 'double' when data_type = 'BOOLEAN' then 'boolean' when data_type = 'TIMESTAMP' then 'timestamp_ntz' when data_type = 'BLOB' then 'binary' when data_type like 'DECIMAL%' then lower(replace(data_type, ' ', '')) else lower(data_type) end as t from information_schema.columns) select 'departments' as table_name, 'missing_table' as kind, null as column_name, null as source_type, null as target_type where not exists (select 1 from information_schema.tables where table_name = 'departments_copy')
union all
select 'departments', 'schema_mismatch', coalesce(s.column_name, d.column_name), s.t, d.t from (select * from c where table_name = 'departments') s full join (select * from c where table_name = 'departments_copy') d on s.column_name = d.column_name where exists (select 1 from information_schema.tables where table_name = 'departments_copy') and s.t is distinct from d.t
union all
select 'salary_history' as table_name, 'missing_table' as kind, null as column_name, null as source_type, null as target_type where not exists (select 1 from information_schema.tables where table_name = 'salary_history_copy')
union all
select 'salary_history', 'schema_mismatch', coalesce(s.column_name, d.column_name), s.t, d.t from (select * from c where table_name = 'salary_history') s full join (select * from c where table_name = 'salary_history_copy') d on s.column_name = d.column_name where exists (select 1 from information_schema.tables where table_name = 'salary_history_copy') and s.t is distinct from d.t
union all
select 'staff' as table_name, 'missing_table' as kind, null as column_name, null as source_type, null as target_type where not exists (select 1 from information_schema.tables where table_name = 'staff_copy')
union all
select 'staff', 'schema_mismatch', coalesce(s.column_name, d.column_name), s.t, d.t from (select * from c where table_name = 'staff') s full join (select * from c where table_name = 'staff_copy') d on s.column_name = d.column_name where exists (select 1 from information_schema.tables where table_name = 'staff_copy') and s.t is distinct from d.t
