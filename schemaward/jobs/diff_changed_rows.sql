-- diff changed rows
with s as (select emp_no as id, cast(emp_no as varchar) as t0, cast(birth_date as varchar) as t1, first_name as t2, last_name as t3, gender as t4, cast(hire_date as varchar) as t5, dept_no as t6, email as t7, job_title as t8, cast(rating as varchar) as t9, cast(fte as varchar) as t10, cast(base_salary as varchar) as t11, cast(is_active as varchar) as t12, cast((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end) as varchar) as t13, hex(photo_sha) as t14, notes as t15 from staff), t as (select emp_no as id, cast(emp_no as varchar) as t0, cast(birth_date as varchar) as t1, first_name as t2, last_name as t3, gender as t4, cast(hire_date as varchar) as t5, dept_no as t6, email as t7, job_title as t8, cast(rating as varchar) as t9, cast(fte as varchar) as t10, cast(base_salary as varchar) as t11, cast(is_active as varchar) as t12, cast((case when updated_at is null then null when microsecond(updated_at) % 1000000 > 500000 then date_trunc('second', updated_at) + interval 1 second else date_trunc('second', updated_at) end) as varchar) as t13, hex(photo_sha) as t14, notes as t15 from staff_copy), sf as (select *, sha256((case when t0 is null then 'N' else cast(length(t0) as varchar) || ':' || t0 end) || (case when t1 is null then 'N' else cast(length(t1) as varchar) || ':' || t1 end) || (case when t2 is null then 'N' else cast(length(t2) as varchar) || ':' || t2 end) || (case when t3 is null then 'N' else cast(length(t3) as varchar) || ':' || t3 end) || (case when t4 is null then 'N' else cast(length(t4) as varchar) || ':' || t4 end) || (case when t5 is null then 'N' else cast(length(t5) as varchar) || ':' || t5 end) || (case when t6 is null then 'N' else cast(length(t6) as varchar) || ':' || t6 end) || (case when t7 is null then 'N' else cast(length(t7) as varchar) || ':' || t7 end) || (case when t8 is null then 'N' else cast(length(t8) as varchar) || ':' || t8 end) || (case when t9 is null then 'N' else cast(length(t9) as varchar) || ':' || t9 end) || (case when t10 is null then 'N' else cast(length(t10) as varchar) || ':' || t10 end) || (case when t11 is null then 'N' else cast(length(t11) as varchar) || ':' || t11 end) || (case when t12 is null then 'N' else cast(length(t12) as varchar) || ':' || t12 end) || (case when t13 is null then 'N' else cast(length(t13) as varchar) || ':' || t13 end) || (case when t14 is null then 'N' else cast(length(t14) as varchar) || ':' || t14 end) || (case when t15 is null then 'N' else cast(length(t15) as varchar) || ':' || t15 end)) as fp from s), tf as (select *, sha256((case when t0 is null then 'N' else cast(length(t0) as varchar) || ':' || t0 end) || (case when t1 is null then 'N' else cast(length(t1) as varchar) || ':' || t1 end) || (case when t2 is null then 'N' else cast(length(t2) as varchar) || ':' || t2 end) || (case when t3 is null then 'N' else cast(length(t3) as varchar) || ':' || t3 end) || (case when t4 is null then 'N' else cast(length(t4) as varchar) || ':' || t4 end) || (case when t5 is null then 'N' else cast(length(t5) as varchar) || ':' || t5 end) || (case when t6 is null then 'N' else cast(length(t6) as varchar) || ':' || t6 end) || (case when t7 is null then 'N' else cast(length(t7) as varchar) || ':' || t7 end) || (case when t8 is null then 'N' else cast(length(t8) as varchar) || ':' || t8 end) || (case when t9 is null then 'N' else cast(length(t9) as varchar) || ':' || t9 end) || (case when t10 is null then 'N' else cast(length(t10) as varchar) || ':' || t10 end) || (case when t11 is null then 'N' else cast(length(t11) as varchar) || ':' || t11 end) || (case when t12 is null then 'N' else cast(length(t12) as varchar) || ':' || t12 end) || (case when t13 is null then 'N' else cast(length(t13) as varchar) || ':' || t13 end) || (case when t14 is null then 'N' else cast(length(t14) as varchar) || ':' || t14 end) || (case when t15 is null then 'N' else cast(length(t15) as varchar) || ':' || t15 end)) as fp from t), sp as (select id, fp, count(*) as n from sf group by all), tp as (select id, fp, count(*) as n from tf group by all), p as (select coalesce(sp.id, tp.id) as id, coalesce(sp.fp, tp.fp) as fp, coalesce(sp.n, 0) as ns, coalesce(tp.n, 0) as nt from sp full join tp on sp.id = tp.id and sp.fp = tp.fp), k as (select id, sum(ns) as rs, sum(nt) as rt from p group by id having count(*) filter (where ns <> nt) > 0), kk as (select id, case when rt = 0 then 'source_only' when rs = 0 then 'target_only' when rs = 1 and rt = 1 then 'changed' else 'ambiguous' end as kind from k), ch as (select kk.id, list_filter([case when sf.t0 is distinct from tf.t0 then 'emp_no' end, case when sf.t1 is distinct from tf.t1 then 'birth_date' end, case when sf.t2 is distinct from tf.t2 then 'first_name' end, case when sf.t3 is distinct from tf.t3 then 'last_name' end, case when sf.t4 is distinct from tf.t4 then 'gender' end, case when sf.t5 is distinct from tf.t5 then 'hire_date' end, case when sf.t6 is distinct from tf.t6 then 'dept_no' end, case when sf.t7 is distinct from tf.t7 then 'email' end, case when sf.t8 is distinct from tf.t8 then 'job_title' end, case when sf.t9 is distinct from tf.t9 then 'rating' end, case when sf.t10 is distinct from tf.t10 then 'fte' end, case when sf.t11 is distinct from tf.t11 then 'base_salary' end, case when sf.t12 is distinct from tf.t12 then 'is_active' end, case when sf.t13 is distinct from tf.t13 then 'updated_at' end, case when sf.t14 is distinct from tf.t14 then 'photo_sha' end, case when sf.t15 is distinct from tf.t15 then 'notes' end], lambda x: x is not null) as columns from kk join sf on sf.id = kk.id join tf on tf.id = kk.id where kk.kind = 'changed') select cast(kk.id as varchar) as row_id, kind, ch.columns from kk left join ch using (id)
