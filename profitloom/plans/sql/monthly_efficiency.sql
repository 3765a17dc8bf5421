-- Efficiency ratios, conversion and goal progress per shop and calendar month.
with m as ({{monthly_pnl}}), a as ({{monthly_ad_spend}})
select m.store_id, m.month,
  case when m.revenue > 0 then m.profit / m.revenue else 0 end as margin,
  case when m.ad_spend > 0 then m.revenue / m.ad_spend else 0 end as roas,
  case when m.ad_spend > 0 then m.profit / m.ad_spend else 0 end as roi,
  case when m.orders > 0 then m.ad_spend / m.orders else 0 end as cpa,
  case when m.orders > 0 then m.revenue / m.orders else 0 end as aov,
  case when a.page_views > 0 then cast(a.purchases as double) / a.page_views else 0 end as conversion,
  case when s.revenue_goal > 0 then m.revenue / cast(s.revenue_goal as double) else 0 end as goal_pct
from m join a on a.store_id = m.store_id and a.month = m.month join shops s on s.store_id = m.store_id
