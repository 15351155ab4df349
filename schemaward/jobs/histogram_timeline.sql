-- histogram timeline
with contents as (
  select distinct collection, run_id, columnName as column_name, chunk, list_sort(entryHistograms) as entries from histogram_archive
), counts as (
  select collection, run_id, column_name, x.value as value, cast(sum(try_cast(x.count as bigint)) as bigint) as n
  from (select collection, run_id, column_name, unnest(entries) as x from contents)
  where regexp_full_match(x.count, '[0-9]{1,18}') group by all having sum(try_cast(x.count as bigint)) > 0
), runs as (
  select *, lag(run_id) over (partition by collection, column_name order by run_id) as previous_run
  from (select distinct collection, column_name, run_id from contents)
), sizes as (
  select r.collection, r.column_name, r.run_id, r.previous_run, cast(coalesce(sum(n), 0) as bigint) as total, count(n) as distinct_values
  from runs r left join counts c using (collection, column_name, run_id) group by all
), pairs as (
  select s.*, p.total as previous_total from sizes s
  left join sizes p on p.collection = s.collection and p.column_name = s.column_name and p.run_id = s.previous_run
), sides as (
  select p.collection, p.column_name, p.run_id, c.value, c.n as now, 0 as before
  from pairs p join counts c using (collection, column_name, run_id)
  union all
  select p.collection, p.column_name, p.run_id, c.value, 0, c.n
  from pairs p join counts c on c.collection = p.collection and c.column_name = p.column_name and c.run_id = p.previous_run
), by_value as (
  select collection, column_name, run_id, value, sum(now) as now, sum(before) as before from sides group by all
)
select p.collection, p.column_name, p.run_id, total, distinct_values, previous_run,
       case when previous_run is not null then count(*) filter (now > 0 and before = 0) end,
       case when previous_run is not null then count(*) filter (now = 0 and before > 0) end,
       case when total > 0 and previous_total > 0 then sum(abs(now / total - before / previous_total)) / 2 end
from pairs p left join by_value v using (collection, column_name, run_id)
group by p.collection, p.column_name, p.run_id, total, distinct_values, previous_run, previous_total
