-- Signed manual adjustments per shop and calendar month of 2025-2026.
with grid as (
  select store_id, cast(unnest(generate_series(timestamp '2025-01-01', timestamp '2026-12-01', interval 1 month)) as date) as month
  from shops
),
a as (select store_id, cast(date_trunc('month', date) as date) as month, sum(amount) as extras, count(*) as n from adjustments group by 1, 2)
select g.store_id, g.month, cast(coalesce(a.extras, 0) as decimal(22,2)) as extras, cast(coalesce(a.n, 0) as bigint) as n_adjustments
from grid g left join a on a.store_id = g.store_id and a.month = g.month
