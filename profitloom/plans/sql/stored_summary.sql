-- Per shop: active products, orders, ad days and ad spend in the stored tables.
select s.store_id,
  cast((select count(distinct p.product_id) from products p where p.store_id = s.store_id and p.status = 'active') as bigint) as products,
  cast((select count(distinct o.order_id) from shop_orders o where o.store_id = s.store_id) as bigint) as orders,
  cast((select count(distinct a.date) from ad_days a where a.store_id = s.store_id) as bigint) as ad_days,
  cast(coalesce((select sum(a.spend) from ad_days a where a.store_id = s.store_id), 0) as decimal(22,2)) as spend
from shops s
