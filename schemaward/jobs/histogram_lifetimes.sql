-- histogram lifetimes
with contents as (
  select distinct collection, run_id, columnName as column_name, chunk, list_sort(entryHistograms) as entries from histogram_archive
), runs as (
  select collection, column_name, run_id, row_number() over (partition by collection, column_name order by run_id) as n
  from (select distinct collection, column_name, run_id from contents)
), counts as (
  select collection, column_name, run_id, x.value as value, sum(try_cast(x.count as bigint)) as count
  from (select collection, column_name, run_id, unnest(entries) as x from contents)
  where regexp_full_match(x.count, '[0-9]{1,18}')
  group by all
), numbered as (
  select *, n - row_number() over (partition by collection, column_name, value, count order by n) as stretch
  from counts join runs using (collection, column_name, run_id)
)
select collection, column_name, value, min(run_id), max(run_id), cast(count as bigint)
from numbered group by collection, column_name, value, count, stretch
