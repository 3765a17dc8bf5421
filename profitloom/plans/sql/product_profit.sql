-- Profit per shop, product and month: order amounts shared among lines by value, or kept under a null product.
with es as ({{effective_settings}}), f as ({{_order_facts}}),
o as (
  select f.order_id, f.store_id, cast(date_trunc('month', f.order_date) as date) as month, cast(f.revenue as double) as revenue,
         cast(case when f.transaction_fee > 0 then f.transaction_fee else f.revenue * es.fee_rate end as double) as fee,
         cast(case es.shipping_mode when 'flat' then es.shipping_value when 'percent' then f.revenue * es.shipping_value else 0 end as double) as shipping,
         cast(f.total_tax as double) as tax
  from f join es on es.store_id = f.store_id where f.counted and f.order_date is not null
),
v as (select order_id, sum(unit_price * quantity) as worth from order_lines group by order_id),
parts as (
  select o.store_id, l.product_id, o.month, l.quantity as units, case when l.unit_cost = 0 then l.quantity else 0 end as uncosted,
         l.unit_cost * l.quantity as cogs, o.revenue, o.fee, o.shipping, o.tax,
         case when v.worth > 0 then cast(l.unit_price * l.quantity as double) / cast(v.worth as double) else 0 end as share
  from o join order_lines l on l.order_id = o.order_id join v on v.order_id = o.order_id
  union all
  select o.store_id, null, o.month, 0, 0, 0, o.revenue, o.fee, o.shipping, o.tax, 1
  from o left join v on v.order_id = o.order_id where coalesce(v.worth, 0) <= 0
),
g as (
  select store_id, product_id, month, cast(sum(units) as bigint) as units, cast(sum(uncosted) as bigint) as uncosted_units,
         sum(revenue * share) as revenue, cast(sum(cogs) as double) as cogs, sum(fee * share) as gateway_fees,
         sum(shipping * share) as shipping, sum(tax * share) as tax
  from parts group by all
)
select g.store_id, g.product_id, g.month, p.title, g.units, g.uncosted_units, g.revenue, g.cogs, g.gateway_fees, g.shipping, g.tax,
       g.revenue - g.cogs - g.gateway_fees - g.shipping - g.tax as profit
from g left join products p on p.product_id = g.product_id
