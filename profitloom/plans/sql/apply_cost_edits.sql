-- Variants after hand-set product and whole-shop cost overrides; the latest touching action wins.
with a as ({{_actions}}),
pa as (
  select store_id, json_extract_string(payload, '$.product_id') as product_id, event_at, action_id,
         json_extract_string(payload, '$.cost') as cost
  from a where action = 'set_product_cost' and coalesce(json_extract_string(payload, '$.product_id'), '') <> ''
),
sa as (select store_id, event_at, action_id, json_extract_string(payload, '$.cost') as cost from a where action = 'apply_cost_all'),
cand as (
  select v.variant_id, p.event_at, p.action_id, p.cost from variants v join pa p on p.store_id = v.store_id and p.product_id = v.product_id
  union all
  select v.variant_id, s.event_at, s.action_id, s.cost from variants v join sa s on s.store_id = v.store_id
),
w as (select *, row_number() over (partition by variant_id order by event_at desc, action_id desc) as rn from cand)
select v.variant_id, v.product_id, v.store_id, v.title, v.sku, v.price,
       case when w.variant_id is null then v.cost else coalesce(try_cast(w.cost as decimal(12,2)), 0) end as cost,
       case when w.variant_id is null then v.cost_source else 'manual' end as cost_source,
       case when w.variant_id is null then v.updated_at else w.event_at end as updated_at
from variants v left join w on w.variant_id = v.variant_id and w.rn = 1
