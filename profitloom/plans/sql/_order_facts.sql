-- Shared: per-order facts (date, counted flag, revenue, line cost of goods and units).
with line_totals as (
  select order_id, sum(unit_cost * quantity) as cogs, sum(quantity) as units, count(*) as item_count
  from order_lines group by order_id
)
select o.order_id, o.store_id,
       cast(timezone('UTC', coalesce(o.processed_at, o.created_at_shop)) as date) as order_date,
       (o.financial_status is null or o.financial_status <> 'cancelled') as counted,
       (o.total - o.refunded_amount) as revenue, o.transaction_fee, o.total_tax,
       coalesce(l.cogs, 0) as cogs, coalesce(l.units, 0) as units, coalesce(l.item_count, 0) as item_count
from shop_orders o left join line_totals l on l.order_id = o.order_id
