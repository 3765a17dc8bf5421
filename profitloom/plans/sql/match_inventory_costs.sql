-- Inventory costs mapped to the last variant carrying the item within each sync call.
with v as ({{_variant_elements}}), i as ({{_inventory_elements}}),
c as (
  select sync_id, inventory_item_id, variant_id,
         row_number() over (partition by sync_id, inventory_item_id order by fetched_at desc, page_no desc, ppos desc, vpos desc, sync_id desc) as rn
  from v where inventory_item_id is not null and variant_id is not null
),
m as (
  select i.sync_id, i.store_id, c.variant_id, i.inventory_item_id, i.cost,
         row_number() over (partition by i.sync_id, c.variant_id order by i.fetched_at desc, i.page_no desc, i.pos desc, i.sync_id desc) as rn
  from i join c on c.sync_id = i.sync_id and c.inventory_item_id = i.inventory_item_id and c.rn = 1
)
select sync_id, store_id, variant_id, inventory_item_id, cost from m where rn = 1
