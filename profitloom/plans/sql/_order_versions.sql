-- Shared: every landed order element, typed, with its version rank.
with p as (
  select sync_id, store_id, fetched_at, page_no, json_extract(body, '$.orders[*]') as l
  from feed_pages where feed = 'orders' and json_valid(body)
), e as (
  select sync_id, store_id, fetched_at, page_no, unnest(l) as el, generate_subscripts(l, 1) - 1 as pos from p
), v as (
  select json_extract_string(el, '$.id') as order_id, store_id,
    json_extract_string(el, '$.name') as order_name,
    try_cast(json_extract_string(el, '$.created_at') as timestamptz) as created_at_shop,
    try_cast(json_extract_string(el, '$.processed_at') as timestamptz) as processed_raw,
    json_extract_string(el, '$.financial_status') as financial_status,
    coalesce(try_cast(json_extract_string(el, '$.total_price') as decimal(12,2)), 0) as total,
    json_extract_string(el, '$.current_total_price') as current_text,
    coalesce(try_cast(json_extract_string(el, '$.subtotal_price') as decimal(12,2)), 0) as subtotal,
    coalesce(try_cast(json_extract_string(el, '$.total_discounts') as decimal(12,2)), 0) as total_discounts,
    coalesce(try_cast(json_extract_string(el, '$.total_tax') as decimal(12,2)), 0) as total_tax,
    json_extract_string(el, '$.currency') as currency,
    json_extract_string(el, '$.payment_gateway_names[0]') as gateway,
    json_extract(el, '$.line_items[*]') as line_items,
    sync_id, fetched_at, page_no, pos
  from e
)
select order_id, store_id, order_name, created_at_shop, coalesce(processed_raw, created_at_shop) as processed_at,
  financial_status, total, subtotal, total_discounts, total_tax, currency, gateway,
  greatest(0, total - case when current_text is null then total
                          else coalesce(try_cast(current_text as decimal(12,2)), 0) end) as refunded_amount,
  line_items, sync_id, fetched_at, page_no, pos,
  row_number() over (partition by order_id order by fetched_at desc, page_no desc, pos desc, sync_id desc) as version_rank
from v where order_id is not null
