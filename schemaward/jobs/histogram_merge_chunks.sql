-- histogram merge chunks
with distinct_docs as (select distinct collection, run_id, chunk, columnName, list_sort(entryHistograms) as entries from histogram_docs), e as (select collection, run_id, columnName, unnest(entries) as x from distinct_docs) select collection, run_id, columnName as column_name, x.value as value, cast(sum(cast(x.count as bigint)) as bigint) as count from e group by all
