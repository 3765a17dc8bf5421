-- Profit and loss per shop and calendar month of 2025-2026.
with es as ({{effective_settings}}), o as ({{_order_facts}}),
grid as (
  select es.store_id, es.monthly_operational, es.shipping_mode, es.shipping_value, es.fee_rate,
         cast(unnest(generate_series(timestamp '2025-01-01', timestamp '2026-12-01', interval 1 month)) as date) as month
  from es
),
sales as (
  select g.store_id, g.month, sum(o.revenue) as revenue, sum(o.cogs) as cogs,
         sum(case when o.transaction_fee > 0 then o.transaction_fee else o.revenue * g.fee_rate end) as fees,
         sum(case g.shipping_mode when 'flat' then g.shipping_value when 'percent' then o.revenue * g.shipping_value else 0 end) as shipping,
         sum(o.total_tax) as tax, count(*) as orders, sum(o.units) as units
  from grid g join o on o.store_id = g.store_id and o.counted and date_trunc('month', o.order_date) = g.month
  group by 1, 2
),
ads as (select store_id, cast(date_trunc('month', date) as date) as month, sum(spend) as ad_spend from ad_days group by 1, 2),
adj as (select store_id, cast(date_trunc('month', date) as date) as month, sum(amount) as extras from adjustments group by 1, 2),
t as (
  select g.store_id, g.month,
    cast(coalesce(s.revenue, 0) as double) as revenue, cast(coalesce(s.cogs, 0) as double) as cogs,
    cast(coalesce(a.ad_spend, 0) as double) as ad_spend, cast(coalesce(s.fees, 0) as double) as gateway_fees,
    cast(coalesce(s.shipping, 0) as double) as shipping, cast(g.monthly_operational as double) as operational,
    cast(coalesce(s.tax, 0) as double) as tax, cast(coalesce(j.extras, 0) as double) as extras,
    cast(coalesce(s.orders, 0) as bigint) as orders
  from grid g left join sales s on s.store_id = g.store_id and s.month = g.month
  left join ads a on a.store_id = g.store_id and a.month = g.month
  left join adj j on j.store_id = g.store_id and j.month = g.month
)
select store_id, month, revenue, cogs, ad_spend, gateway_fees, shipping, operational, tax, extras,
       cogs + ad_spend + gateway_fees + shipping + operational + tax + extras as total_costs,
       revenue - (cogs + ad_spend + gateway_fees + shipping + operational + tax + extras) as profit, orders
from t
