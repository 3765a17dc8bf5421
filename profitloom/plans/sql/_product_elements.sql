-- Shared: active product elements of product pages with their position.
with p as (
  select sync_id, store_id, fetched_at, page_no, json_extract(body, '$.products[*]') as l
  from feed_pages where feed = 'products' and json_valid(body)
), e as (
  select sync_id, store_id, fetched_at, page_no, unnest(l) as el, generate_subscripts(l, 1) - 1 as ppos from p
)
select * from e where json_extract_string(el, '$.status') = 'active'
