-- row fingerprint compat
select cast(emp_no as varchar) as row_id, (case when p = '' then 0 when (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) = -9223372036854775808 then (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) else abs((case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end)) end)::bigint as fingerprint from (select emp_no, coalesce(cast(birth_date as varchar), 'null') || coalesce(first_name, 'null') || coalesce(last_name, 'null') || coalesce(gender, 'null') || coalesce(cast(hire_date as varchar), 'null') || coalesce(dept_no, 'null') || coalesce(email, 'null') || coalesce(job_title, 'null') || coalesce(cast(rating as varchar), 'null') || coalesce(cast(fte as varchar), 'null') || coalesce(cast(base_salary as varchar), 'null') || coalesce(cast(is_active as varchar), 'null') || coalesce(strftime((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end), '%Y-%m-%dT%H:%M') || case when second((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end)) <> 0 then ':' || lpad(cast(second((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end)) as varchar), 2, '0') else '' end, 'null') || coalesce(hex(photo_sha), 'null') as p from staff)
