-- histogram lookup
select oid, collection, run_id, chunk, written_at, columnName, entryHistograms from histogram_docs where collection = 'staff' and columnName = 'rating' and run_id = (select max(run_id) from histogram_docs where collection = 'staff')
