-- Profit and loss per request: counted orders in range, ad spend, adjustments and prorated overhead.
with p as ({{resolve_periods}}),
es as ({{effective_settings}}),
o as ({{_order_facts}}),
req as (
  select p.request_id, p.store_id, p.date_from, p.date_to, es.monthly_operational, es.shipping_mode,
         es.shipping_value, es.fee_rate
  from p join es on es.store_id = p.store_id
),
sales as (
  select r.request_id, sum(o.revenue) as revenue, sum(o.cogs) as cogs,
         sum(case when o.transaction_fee > 0 then o.transaction_fee else o.revenue * r.fee_rate end) as fees,
         sum(case r.shipping_mode when 'flat' then r.shipping_value when 'percent' then o.revenue * r.shipping_value else 0 end) as shipping,
         sum(o.total_tax) as tax, count(*) as orders, sum(o.units) as units
  from req r join o on o.store_id = r.store_id and o.counted and o.order_date between r.date_from and r.date_to
  group by r.request_id
),
ads as (
  select r.request_id, sum(a.spend) as ad_spend
  from req r join ad_days a on a.store_id = r.store_id and a.date between r.date_from and r.date_to
  group by r.request_id
),
adj as (
  select r.request_id, sum(a.amount) as extras
  from req r join adjustments a on a.store_id = r.store_id and a.date between r.date_from and r.date_to
  group by r.request_id
),
days as (
  select request_id, monthly_operational,
         cast(unnest(generate_series(cast(date_from as timestamp), cast(date_to as timestamp), interval 1 day)) as date) as d
  from req
),
op as (
  select request_id, sum(cast(monthly_operational as double) / day(last_day(d))) as operational
  from days group by request_id
),
t as (
  select r.request_id, r.store_id, r.date_from, r.date_to,
         cast(coalesce(s.revenue, 0) as double) as revenue, cast(coalesce(s.cogs, 0) as double) as cogs,
         cast(coalesce(a.ad_spend, 0) as double) as ad_spend, cast(coalesce(s.fees, 0) as double) as gateway_fees,
         cast(coalesce(s.shipping, 0) as double) as shipping, coalesce(op.operational, 0) as operational,
         cast(coalesce(s.tax, 0) as double) as tax, cast(coalesce(j.extras, 0) as double) as extras,
         cast(coalesce(s.orders, 0) as bigint) as orders, cast(coalesce(s.units, 0) as bigint) as units
  from req r left join sales s on s.request_id = r.request_id left join ads a on a.request_id = r.request_id
  left join adj j on j.request_id = r.request_id left join op on op.request_id = r.request_id
)
select request_id, store_id, date_from, date_to, revenue, cogs, ad_spend, gateway_fees, shipping, operational,
       tax, extras,
       cogs + ad_spend + gateway_fees + shipping + operational + tax + extras as total_costs,
       revenue - (cogs + ad_spend + gateway_fees + shipping + operational + tax + extras) as profit,
       orders, units
from t
