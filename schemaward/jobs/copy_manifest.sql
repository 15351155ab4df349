-- copy manifest
select * from schema_tables where table_schema = 'hr'
