-- Stored products after upserting the latest landed active versions.
with b as ({{ingest_products}}),
j as (
  select coalesce(t.product_id, b.product_id) as product_id, t.product_id is not null as stored,
         (b.product_id is not null and (t.product_id is null or not coalesce(t.fetched_at > b.fetched_at, false))) as take,
         t.store_id as ts, t.title as tt, t.image as ti, t.status as tst, t.fetched_at as tf,
         b.store_id as bs, b.title as bt, b.image as bi, b.status as bst, b.fetched_at as bf
  from products t full outer join b on b.product_id = t.product_id
)
select product_id, case when stored then ts else bs end as store_id, case when take then bt else tt end as title,
       case when take then bi else ti end as image, case when take then bst else tst end as status,
       case when take then bf else tf end as fetched_at
from j
