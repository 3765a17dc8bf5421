-- Line items of each order's latest landed version, with their position.
with v as ({{_order_versions}}),
w as (select order_id, store_id, line_items as l from v where version_rank = 1),
x as (select order_id, store_id, unnest(l) as li, generate_subscripts(l, 1) - 1 as line_no from w)
select order_id, cast(line_no as integer) as line_no, store_id,
       json_extract_string(li, '$.product_id') as product_id, json_extract_string(li, '$.variant_id') as variant_id,
       json_extract_string(li, '$.title') as title, try_cast(json_extract(li, '$.quantity') as integer) as quantity,
       coalesce(try_cast(json_extract_string(li, '$.price') as decimal(12,2)), 0) as unit_price
from x
