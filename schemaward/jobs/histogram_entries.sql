-- histogram entries
select oid, collection, run_id, chunk, columnName as column_name, e.value as value, case when regexp_full_match(e.count, '[0-9]+') then try_cast(e.count as bigint) end as count from (select *, unnest(entryHistograms) as e from histogram_docs)
