-- Change of 13 metrics between each request's current and previous range.
with p as ({{resolve_periods}}),
es as ({{effective_settings}}),
o as ({{_order_facts}}),
legs as (
  select request_id, store_id, 'current' as leg, date_from, date_to from p
  union all
  select request_id, store_id, 'previous' as leg, prev_from, prev_to from p
),
req as (
  select l.*, es.monthly_operational, es.shipping_mode, es.shipping_value, es.fee_rate
  from legs l join es on es.store_id = l.store_id
),
sales as (
  select r.request_id, r.leg, sum(o.revenue) as revenue, sum(o.cogs) as cogs,
         sum(case when o.transaction_fee > 0 then o.transaction_fee else o.revenue * r.fee_rate end) as fees,
         sum(case r.shipping_mode when 'flat' then r.shipping_value when 'percent' then o.revenue * r.shipping_value else 0 end) as shipping,
         sum(o.total_tax) as tax, count(*) as orders
  from req r join o on o.store_id = r.store_id and o.counted and o.order_date between r.date_from and r.date_to
  group by r.request_id, r.leg
),
ads as (
  select r.request_id, r.leg, sum(a.spend) as ad_spend, sum(a.page_views) as pv, sum(a.purchases) as pu
  from req r join ad_days a on a.store_id = r.store_id and a.date between r.date_from and r.date_to
  group by r.request_id, r.leg
),
adj as (
  select r.request_id, r.leg, sum(a.amount) as extras
  from req r join adjustments a on a.store_id = r.store_id and a.date between r.date_from and r.date_to
  group by r.request_id, r.leg
),
days as (
  select request_id, leg, monthly_operational,
         cast(unnest(generate_series(cast(date_from as timestamp), cast(date_to as timestamp), interval 1 day)) as date) as d
  from req
),
op as (select request_id, leg, sum(cast(monthly_operational as double) / day(last_day(d))) as operational from days group by 1, 2),
t as (
  select r.request_id, r.leg,
    cast(coalesce(s.revenue, 0) as double) as revenue, cast(coalesce(s.cogs, 0) as double) as cogs,
    cast(coalesce(a.ad_spend, 0) as double) as ad_spend, cast(coalesce(s.fees, 0) as double) as gateway_fees,
    cast(coalesce(s.shipping, 0) as double) as shipping, coalesce(op.operational, 0) as operational,
    cast(coalesce(s.tax, 0) as double) as tax, cast(coalesce(j.extras, 0) as double) as extras,
    cast(coalesce(s.orders, 0) as double) as orders, coalesce(a.pv, 0) as pv, coalesce(a.pu, 0) as pu
  from req r left join sales s on s.request_id = r.request_id and s.leg = r.leg
  left join ads a on a.request_id = r.request_id and a.leg = r.leg
  left join adj j on j.request_id = r.request_id and j.leg = r.leg
  left join op on op.request_id = r.request_id and op.leg = r.leg
),
m as (
  select *, cogs + ad_spend + gateway_fees + shipping + operational + tax + extras as total_costs,
         revenue - (cogs + ad_spend + gateway_fees + shipping + operational + tax + extras) as profit
  from t
),
k as (
  select request_id, leg, profit, revenue, total_costs, gateway_fees, ad_spend, cogs, orders,
    case when revenue > 0 then profit / revenue else 0 end as margin,
    case when ad_spend > 0 then revenue / ad_spend else 0 end as roas,
    case when ad_spend > 0 then profit / ad_spend else 0 end as roi,
    case when orders > 0 then ad_spend / orders else 0 end as cpa,
    case when orders > 0 then revenue / orders else 0 end as aov,
    case when pv > 0 then cast(pu as double) / pv else 0 end as conversion
  from m
),
long as (
  unpivot k on profit, revenue, margin, roi, roas, orders, aov, conversion, total_costs, gateway_fees, ad_spend, cpa, cogs
  into name metric value v
),
w as (
  select request_id, metric,
         max(case when leg = 'current' then v end) as current,
         max(case when leg = 'previous' then v end) as previous
  from long group by request_id, metric
),
dl as (select *, case when previous <> 0 then (current - previous) / previous else 0 end as delta from w)
select request_id, metric, current, previous, delta,
  case when delta = 0 then 'flat'
       when (metric in ('profit','revenue','margin','roi','roas','orders','aov','conversion') and delta > 0)
         or (metric in ('total_costs','gateway_fees','ad_spend','cpa','cogs') and delta < 0) then 'good'
       else 'bad' end as direction
from dl
