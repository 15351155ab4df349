-- verify copy compat
select 'salary_history' as table_name, kind, row_id, surplus from (with s as (select emp_no as id, (case when p = '' then 0 when (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) = -9223372036854775808 then (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) else abs((case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end)) end)::bigint as fp from (select emp_no, coalesce(cast(salary as varchar), 'null') || coalesce(currency, 'null') || coalesce(cast(from_date as varchar), 'null') || coalesce(cast(to_date as varchar), 'null') || coalesce(strftime((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end), '%Y-%m-%dT%H:%M') || case when second((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end)) <> 0 then ':' || lpad(cast(second((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end)) as varchar), 2, '0') else '' end, 'null') || coalesce(strftime((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end), '%Y-%m-%dT%H:%M') || case when second((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end)) <> 0 then ':' || lpad(cast(second((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end)) as varchar), 2, '0') else '' end, 'null') || coalesce(change_reason, 'null') || coalesce(cast(approved_by as varchar), 'null') as p from salary_history)), c as (select emp_no as id, (case when p = '' then 0 when (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) = -9223372036854775808 then (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) else abs((case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end)) end)::bigint as fp from (select emp_no, coalesce(cast(salary as varchar), 'null') || coalesce(currency, 'null') || coalesce(cast(from_date as varchar), 'null') || coalesce(cast(to_date as varchar), 'null') || coalesce(strftime((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end), '%Y-%m-%dT%H:%M') || case when second((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end)) <> 0 then ':' || lpad(cast(second((case when changed_at is null then null when microsecond(changed_at) % 1000000 > 500000 then date_trunc('second', changed_at) + interval 1 second else date_trunc('second', changed_at) end)) as varchar), 2, '0') else '' end, 'null') || coalesce(strftime((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end), '%Y-%m-%dT%H:%M') || case when second((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end)) <> 0 then ':' || lpad(cast(second((case when recorded_at is null then null when microsecond(recorded_at) % 1000000 > 500000 then date_trunc('second', recorded_at) + interval 1 second else date_trunc('second', recorded_at) end)) as varchar), 2, '0') else '' end, 'null') || coalesce(change_reason, 'null') || coalesce(cast(approved_by as varchar), 'null') as p from salary_history_copy)), sc as (select fp, count(*) as n, max(id) as id from s group by fp), tc as (select fp, count(*) as n, max(id) as id from c group by fp) select case when coalesce(sc.n,0) > coalesce(tc.n,0) then 'source_only' else 'target_only' end as kind, cast(case when coalesce(sc.n,0) > coalesce(tc.n,0) then sc.id else tc.id end as varchar) as row_id, abs(coalesce(sc.n,0) - coalesce(tc.n,0)) as surplus from sc full join tc using (fp) where coalesce(sc.n,0) <> coalesce(tc.n,0))
union all
select 'staff' as table_name, kind, row_id, surplus from (with s as (select emp_no as id, (case when p = '' then 0 when (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) = -9223372036854775808 then (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) else abs((case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end)) end)::bigint as fp from (select emp_no, coalesce(cast(birth_date as varchar), 'null') || coalesce(first_name, 'null') || coalesce(last_name, 'null') || coalesce(gender, 'null') || coalesce(cast(hire_date as varchar), 'null') || coalesce(dept_no, 'null') || coalesce(email, 'null') || coalesce(job_title, 'null') || coalesce(cast(rating as varchar), 'null') || coalesce(cast(fte as varchar), 'null') || coalesce(cast(base_salary as varchar), 'null') || coalesce(cast(is_active as varchar), 'null') || coalesce(strftime((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end), '%Y-%m-%dT%H:%M') || case when second((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end)) <> 0 then ':' || lpad(cast(second((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end)) as varchar), 2, '0') else '' end, 'null') || coalesce(hex(photo_sha), 'null') as p from staff)), c as (select emp_no as id, (case when p = '' then 0 when (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) = -9223372036854775808 then (case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end) else abs((case when list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) >= 9223372036854775808 then list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) - 18446744073709551616 else list_reduce(flatten(list_transform(string_split(p, ''), lambda x: case when unicode(x) > 65535 then [55296 + ((unicode(x) - 65536) >> 10), 56320 + ((unicode(x) - 65536) & 1023)] else [unicode(x)] end)), lambda a, u: (a * 131 + u) % 18446744073709551616, 0::hugeint) end)) end)::bigint as fp from (select emp_no, coalesce(cast(birth_date as varchar), 'null') || coalesce(first_name, 'null') || coalesce(last_name, 'null') || coalesce(gender, 'null') || coalesce(cast(hire_date as varchar), 'null') || coalesce(dept_no, 'null') || coalesce(email, 'null') || coalesce(job_title, 'null') || coalesce(cast(rating as varchar), 'null') || coalesce(cast(fte as varchar), 'null') || coalesce(cast(base_salary as varchar), 'null') || coalesce(cast(is_active as varchar), 'null') || coalesce(strftime((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end), '%Y-%m-%dT%H:%M') || case when second((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end)) <> 0 then ':' || lpad(cast(second((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end)) as varchar), 2, '0') else '' end, 'null') || coalesce(hex(photo_sha), 'null') as p from staff_copy)), sc as (select fp, count(*) as n, max(id) as id from s group by fp), tc as (select fp, count(*) as n, max(id) as id from c group by fp) select case when coalesce(sc.n,0) > coalesce(tc.n,0) then 'source_only' else 'target_only' end as kind, cast(case when coalesce(sc.n,0) > coalesce(tc.n,0) then sc.id else tc.id end as varchar) as row_id, abs(coalesce(sc.n,0) - coalesce(tc.n,0)) as surplus from sc full join tc using (fp) where coalesce(sc.n,0) <> coalesce(tc.n,0))
union all
select 'departments', 'missing_table', null, null
