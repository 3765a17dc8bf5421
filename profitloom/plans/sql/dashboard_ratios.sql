-- Efficiency ratios, conversion and goal progress per request.
with d as ({{store_dashboard}}),
p as ({{resolve_periods}}),
funnel as (
  select p.request_id, sum(a.page_views) as pv, sum(a.purchases) as pu
  from p join ad_days a on a.store_id = p.store_id and a.date between p.date_from and p.date_to
  group by p.request_id
),
g as (select d.*, cast(s.revenue_goal as double) as goal, coalesce(f.pv, 0) as pv, coalesce(f.pu, 0) as pu
      from d join shops s on s.store_id = d.store_id left join funnel f on f.request_id = d.request_id)
select request_id,
  case when revenue > 0 then profit / revenue else 0 end as margin,
  case when ad_spend > 0 then revenue / ad_spend else 0 end as roas,
  case when ad_spend > 0 then profit / ad_spend else 0 end as roi,
  case when orders > 0 then ad_spend / orders else 0 end as cpa,
  case when orders > 0 then revenue / orders else 0 end as aov,
  case when pv > 0 then cast(pu as double) / pv else 0 end as conversion,
  case when goal > 0 then revenue / goal else 0 end as goal_pct,
  least(case when goal > 0 then revenue / goal else 0 end, 1.0) as goal_capped,
  case when goal > 0 then greatest(goal - revenue, 0) end as goal_remaining
from g
