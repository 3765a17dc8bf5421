-- Every day of each request's range with bar heights relative to the peak revenue day.
with p as ({{resolve_periods}}), es as ({{effective_settings}}), f as ({{_daily_facts}}),
days as (
  select p.request_id, p.store_id, es.monthly_operational,
         cast(unnest(generate_series(cast(p.date_from as timestamp), cast(p.date_to as timestamp), interval 1 day)) as date) as d
  from p join es on es.store_id = p.store_id
),
r as (
  select x.request_id, x.d as date, cast(coalesce(f.revenue, 0) as double) as revenue,
         cast(coalesce(f.costs, 0) as double) + cast(x.monthly_operational as double) / day(last_day(x.d)) as costs
  from days x left join f on f.store_id = x.store_id and f.d = x.d
),
pk as (select *, revenue - costs as profit, greatest(1.0, max(revenue) over (partition by request_id)) as peak from r)
select request_id, date, revenue, costs, profit, greatest(revenue / peak, 0) as revenue_share,
       greatest(profit, 0) / peak as profit_share, greatest(costs / peak, 0) as costs_share
from pk
