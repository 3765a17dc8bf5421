-- Latest landed version of each variant of an active product.
with v as ({{_variant_elements}}),
r as (
  select *, row_number() over (partition by variant_id order by fetched_at desc, page_no desc, ppos desc, vpos desc, sync_id desc) as rn
  from v where variant_id is not null
)
select variant_id, product_id, store_id, title, sku, price, inventory_item_id, sync_id, fetched_at from r where rn = 1
