-- Shared: variants of active product elements with their full version rank.
with e as ({{_product_elements}}),
x as (
  select sync_id, store_id, fetched_at, page_no, ppos, json_extract_string(el, '$.id') as product_id,
         json_extract(el, '$.variants[*]') as l
  from e
), v as (
  select sync_id, store_id, fetched_at, page_no, ppos, product_id, unnest(l) as va, generate_subscripts(l, 1) - 1 as vpos
  from x
)
select json_extract_string(va, '$.id') as variant_id, product_id, store_id, json_extract_string(va, '$.title') as title,
       json_extract_string(va, '$.sku') as sku,
       coalesce(try_cast(json_extract_string(va, '$.price') as decimal(12,2)), 0) as price,
       json_extract_string(va, '$.inventory_item_id') as inventory_item_id, sync_id, fetched_at, page_no, ppos, vpos
from v
