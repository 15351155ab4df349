-- histogram store scan
select oid, collection, run_id, chunk, written_at, columnName, entryHistograms from histogram_docs where collection = 'staff'
