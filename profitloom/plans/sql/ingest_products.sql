-- Latest landed version of each active product.
with e as ({{_product_elements}}),
r as (
  select json_extract_string(el, '$.id') as product_id, store_id, json_extract_string(el, '$.title') as title,
         json_extract_string(el, '$.image.src') as image, json_extract_string(el, '$.status') as status, fetched_at,
         row_number() over (partition by json_extract_string(el, '$.id') order by fetched_at desc, page_no desc, ppos desc, sync_id desc) as rn
  from e where json_extract_string(el, '$.id') is not null
)
select product_id, store_id, title, image, status, fetched_at from r where rn = 1
