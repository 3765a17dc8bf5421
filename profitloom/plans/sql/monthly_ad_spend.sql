-- Ad spend and funnel counters per shop and calendar month of 2025-2026.
with grid as (
  select store_id, cast(unnest(generate_series(timestamp '2025-01-01', timestamp '2026-12-01', interval 1 month)) as date) as month
  from shops
),
a as (
  select store_id, cast(date_trunc('month', date) as date) as month, sum(spend) as ad_spend,
         sum(page_views) as page_views, sum(purchases) as purchases, count(*) as n
  from ad_days group by 1, 2
)
select g.store_id, g.month, cast(coalesce(a.ad_spend, 0) as decimal(22,2)) as ad_spend,
       cast(coalesce(a.page_views, 0) as bigint) as page_views, cast(coalesce(a.purchases, 0) as bigint) as purchases,
       cast(coalesce(a.n, 0) as bigint) as ad_days
from grid g left join a on a.store_id = g.store_id and a.month = g.month
