-- Shared: inventory elements with a cost, parsed leniently.
with p as (
  select sync_id, store_id, fetched_at, page_no, json_extract(body, '$.inventory_items[*]') as l
  from feed_pages where feed = 'inventory' and json_valid(body)
), e as (
  select sync_id, store_id, fetched_at, page_no, unnest(l) as el, generate_subscripts(l, 1) - 1 as pos from p
)
select json_extract_string(el, '$.id') as inventory_item_id, store_id,
       coalesce(try_cast(json_extract_string(el, '$.cost') as decimal(12,2)), 0) as cost, sync_id, fetched_at, page_no, pos
from e
where json_extract_string(el, '$.cost') is not null and json_extract_string(el, '$.id') is not null
