-- Key and reference breaches per table and rule.
with pk as (
  select 'shops' as table_name, count(*) filter (where store_id is null or c > 1) as v from (select store_id, count(*) over (partition by store_id) as c from shops)
  union all select 'shop_settings', count(*) filter (where store_id is null or c > 1) from (select store_id, count(*) over (partition by store_id) as c from shop_settings)
  union all select 'shop_orders', count(*) filter (where order_id is null or c > 1) from (select order_id, count(*) over (partition by order_id) as c from shop_orders)
  union all select 'order_lines', count(*) filter (where line_id is null or c > 1) from (select line_id, count(*) over (partition by line_id) as c from order_lines)
  union all select 'products', count(*) filter (where product_id is null or c > 1) from (select product_id, count(*) over (partition by product_id) as c from products)
  union all select 'variants', count(*) filter (where variant_id is null or c > 1) from (select variant_id, count(*) over (partition by variant_id) as c from variants)
  union all select 'ad_days', count(*) filter (where store_id is null or date is null or c > 1) from (select store_id, date, count(*) over (partition by store_id, date) as c from ad_days)
  union all select 'adjustments', count(*) filter (where adjustment_id is null or c > 1) from (select adjustment_id, count(*) over (partition by adjustment_id) as c from adjustments)
), fk as (
  select 'shop_settings' as table_name, count(*) filter (where store_id is not null and store_id not in (select store_id from shops where store_id is not null)) as v from shop_settings
  union all select 'shop_orders', count(*) filter (where store_id is not null and store_id not in (select store_id from shops where store_id is not null)) from shop_orders
  union all select 'order_lines', count(*) filter (where store_id is not null and store_id not in (select store_id from shops where store_id is not null)) from order_lines
  union all select 'products', count(*) filter (where store_id is not null and store_id not in (select store_id from shops where store_id is not null)) from products
  union all select 'variants', count(*) filter (where store_id is not null and store_id not in (select store_id from shops where store_id is not null)) from variants
  union all select 'ad_days', count(*) filter (where store_id is not null and store_id not in (select store_id from shops where store_id is not null)) from ad_days
  union all select 'adjustments', count(*) filter (where store_id is not null and store_id not in (select store_id from shops where store_id is not null)) from adjustments
)
select table_name, 'pk' as rule, cast(v as bigint) as violations from pk
union all select table_name, 'fk_store', cast(v as bigint) from fk
union all select 'order_lines', 'fk_order', cast(count(*) as bigint) from order_lines l
  where not exists (select 1 from shop_orders o where o.order_id = l.order_id)
union all select 'variants', 'fk_product', cast(count(*) as bigint) from variants v
  where v.product_id is not null and not exists (select 1 from products p where p.product_id = v.product_id)
