-- histogram totals
with distinct_docs as (select distinct collection, run_id, chunk, columnName, list_sort(entryHistograms) as entries from histogram_docs), per_doc as (select collection, run_id, columnName, coalesce((select sum(case when regexp_full_match(x.count, '[0-9]+') then cast(x.count as bigint) else 0 end) from unnest(entries) as t(x)), 0) as total from distinct_docs) select collection, run_id, columnName as column_name, count(*) as documents, cast(sum(total) as bigint) as total from per_doc group by all
