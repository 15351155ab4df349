-- catalog columns
select table_name, column_name, ordinal_position, data_type from schema_columns where table_schema = 'hr'
