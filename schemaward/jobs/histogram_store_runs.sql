-- histogram store runs
select collection, run_id, count(*) as documents, count(distinct (chunk, columnName, list_sort(entryHistograms))) as distinct_documents, count(distinct columnName) as columns, count(distinct chunk) as chunks, min(written_at) as first_written, max(written_at) as last_written from histogram_docs group by all
