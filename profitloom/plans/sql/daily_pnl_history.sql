-- Daily revenue, costs and profit for every shop and day of 2025-2026.
with es as ({{effective_settings}}), f as ({{_daily_facts}}),
days as (
  select es.store_id, es.monthly_operational,
         cast(unnest(generate_series(timestamp '2025-01-01', timestamp '2026-12-31', interval 1 day)) as date) as d
  from es
),
r as (
  select x.store_id, x.d as date, cast(coalesce(f.revenue, 0) as double) as revenue,
         cast(coalesce(f.costs, 0) as double) + cast(x.monthly_operational as double) / day(last_day(x.d)) as costs
  from days x left join f on f.store_id = x.store_id and f.d = x.d
)
select store_id, date, revenue, costs, revenue - costs as profit from r
