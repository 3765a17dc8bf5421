-- Stored orders with defaults and order date, minus rows breaking the table's keys.
with c as (select order_id, count(*) as n from shop_orders where order_id is not null group by 1)
select o.order_id, o.store_id, o.order_name, o.created_at_shop, o.processed_at,
       cast(timezone('UTC', coalesce(o.processed_at, o.created_at_shop)) as date) as order_date,
       o.financial_status, coalesce(o.total, 0) as total, coalesce(o.subtotal, 0) as subtotal,
       coalesce(o.total_discounts, 0) as total_discounts, coalesce(o.total_tax, 0) as total_tax,
       coalesce(o.currency, 'GBP') as currency, o.gateway, coalesce(o.transaction_fee, 0) as transaction_fee,
       coalesce(o.refunded_amount, 0) as refunded_amount, o.fetched_at
from shop_orders o join c on c.order_id = o.order_id and c.n = 1
where o.store_id in (select store_id from shops)
