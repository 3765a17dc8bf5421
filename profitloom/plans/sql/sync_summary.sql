-- Per shop with any non-fx page: active products, orders, reported ad days and their GBP spend.
with s as (select distinct store_id from feed_pages where feed <> 'fx' and store_id is not null),
pe as ({{_product_elements}}),
pr as (select store_id, count(distinct json_extract_string(el, '$.id')) as products from pe group by 1),
ov as ({{_order_versions}}),
o as (select store_id, count(distinct order_id) as orders from ov group by 1),
c as ({{convert_ad_spend}}),
a as (select store_id, count(*) as ad_days, sum(spend_gbp) as spend from c group by 1)
select s.store_id, cast(coalesce(pr.products, 0) as bigint) as products, cast(coalesce(o.orders, 0) as bigint) as orders,
       cast(coalesce(a.ad_days, 0) as bigint) as ad_days, cast(coalesce(a.spend, 0) as decimal(22,2)) as spend
from s left join pr on pr.store_id = s.store_id left join o on o.store_id = s.store_id left join a on a.store_id = s.store_id
