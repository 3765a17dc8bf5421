-- One cost per inventory item from the latest page.
with i as ({{_inventory_elements}}),
r as (select *, row_number() over (partition by inventory_item_id order by fetched_at desc, page_no desc, pos desc, sync_id desc) as rn from i)
select inventory_item_id, store_id, cost, sync_id, fetched_at from r where rn = 1
