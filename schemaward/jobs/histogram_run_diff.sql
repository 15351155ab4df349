-- histogram run diff
with distinct_docs as (select distinct collection, run_id, chunk, columnName, list_sort(entryHistograms) as entries from histogram_docs), e as (select run_id, columnName, unnest(entries) as x from distinct_docs where collection = 'staff'), m as (select columnName as column_name, x.value as value, cast(sum(cast(x.count as bigint) * (run_id = '2026-11-01T02:00:00Z')::int) as bigint) as count_a, cast(sum(cast(x.count as bigint) * (run_id = '2026-11-24T02:00:00Z')::int) as bigint) as count_b from e group by all) select * from m where count_a <> count_b
