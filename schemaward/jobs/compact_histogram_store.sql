-- compact histogram store
with contents as (
  select collection, run_id, columnName as column_name, chunk, list_sort(entryHistograms) as entries, count(*) as copies
  from histogram_archive group by all
), columns as (
  select collection, run_id, column_name, sum(copies) as documents, sum(copies - 1) as copies from contents group by all
), entries as (
  select collection, run_id, column_name, x.value as value, x.count as text,
         coalesce(regexp_full_match(x.count, '[0-9]{1,18}'), false) as sound
  from (select collection, run_id, column_name, unnest(entries) as x from contents)
), by_value as (
  select collection, run_id, column_name, value, count(*) filter (sound) as sound, count(*) filter (not sound) as faulty,
         sum(case when sound then try_cast(text as bigint) else 0 end) as total
  from entries group by all
), sums as (
  select collection, run_id, column_name, count(*) filter (sound > 0) as entries, sum(total) as total, sum(faulty) as faulty
  from by_value group by all
)
select collection, run_id, column_name, cast(documents as bigint), cast(copies as bigint), cast(coalesce(entries, 0) as bigint),
       cast(coalesce(total, 0) as bigint), cast(coalesce(faulty, 0) as bigint)
from columns left join sums using (collection, run_id, column_name)
