-- Money metrics of each request in its display currency (GBP when the rate is unknown or zero).
with d as ({{store_dashboard}}), r as ({{dashboard_ratios}}), p as ({{resolve_periods}}), fx as ({{ingest_fx_rates}}),
g as (
  select d.*, r.cpa, r.aov, r.goal_remaining, p.currency as want, fx.rate as fx_rate
  from d join r on r.request_id = d.request_id join p on p.request_id = d.request_id
  left join fx on fx.base = 'GBP' and fx.target = p.currency and fx.rate <> 0
),
k as (
  select *, case when want = 'GBP' or fx_rate is null then 'GBP' else want end as currency,
         case when want = 'GBP' or fx_rate is null then 1.0 else fx_rate end as rate
  from g
)
select request_id, currency, rate, revenue * rate as revenue, cogs * rate as cogs, ad_spend * rate as ad_spend,
       gateway_fees * rate as gateway_fees, shipping * rate as shipping, operational * rate as operational,
       tax * rate as tax, extras * rate as extras, total_costs * rate as total_costs, profit * rate as profit,
       cpa * rate as cpa, aov * rate as aov, goal_remaining * rate as goal_remaining
from k
