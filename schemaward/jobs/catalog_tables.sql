-- catalog tables
select table_schema, table_name, table_type from schema_tables where table_schema = 'hr'
