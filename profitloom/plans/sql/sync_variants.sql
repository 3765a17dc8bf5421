-- Variants after upserting landed active versions and applying landed costs (manual costs kept);
-- the sync time is the newest landing time of the pages.
with v as ({{_variant_elements}}), i as ({{_inventory_elements}}),
sync_time as (select max(landed_at) as t from feed_pages),
b as (
  select * from (
    select *, row_number() over (partition by variant_id order by fetched_at desc, page_no desc, ppos desc, vpos desc, sync_id desc) as rn
    from v where variant_id is not null
  ) where rn = 1
),
carrier as (
  select sync_id, inventory_item_id, variant_id,
         row_number() over (partition by sync_id, inventory_item_id order by fetched_at desc, page_no desc, ppos desc, vpos desc, sync_id desc) as rn
  from v where inventory_item_id is not null and variant_id is not null
),
costs as (
  select * from (
    select c.variant_id, i.cost,
           row_number() over (partition by c.variant_id order by i.fetched_at desc, i.page_no desc, i.pos desc, i.sync_id desc) as rn
    from i join carrier c on c.sync_id = i.sync_id and c.inventory_item_id = i.inventory_item_id and c.rn = 1
  ) where rn = 1
),
m as (
  select coalesce(t.variant_id, b.variant_id) as variant_id,
         case when b.variant_id is not null then b.product_id else t.product_id end as product_id,
         case when t.variant_id is not null then t.store_id else b.store_id end as store_id,
         case when b.variant_id is not null then b.title else t.title end as title,
         case when b.variant_id is not null then b.sku else t.sku end as sku,
         case when b.variant_id is not null then b.price else t.price end as price,
         case when t.variant_id is not null then t.cost else 0 end as cost,
         case when t.variant_id is not null then t.cost_source else 'none' end as cost_source,
         case when t.variant_id is not null then t.updated_at else (select t from sync_time) end as updated_at
  from variants t full outer join b on b.variant_id = t.variant_id
)
select m.variant_id, m.product_id, m.store_id, m.title, m.sku, m.price,
       case when c.variant_id is not null and coalesce(m.cost_source, '') <> 'manual' then c.cost else m.cost end as cost,
       case when c.variant_id is not null and coalesce(m.cost_source, '') <> 'manual' then 'shopify' else m.cost_source end as cost_source,
       case when c.variant_id is not null and coalesce(m.cost_source, '') <> 'manual' then (select t from sync_time) else m.updated_at end as updated_at
from m left join costs c on c.variant_id = m.variant_id
