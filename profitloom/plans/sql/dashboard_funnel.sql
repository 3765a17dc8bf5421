-- Five funnel stages per request with share of page views and conversion.
with p as ({{resolve_periods}}),
req as (select p.* from p join shops s on s.store_id = p.store_id),
sums as (
  select r.request_id,
         coalesce(sum(a.page_views), 0) as page_views, coalesce(sum(a.view_content), 0) as view_content,
         coalesce(sum(a.add_to_cart), 0) as add_to_cart, coalesce(sum(a.initiate_checkout), 0) as initiate_checkout,
         coalesce(sum(a.purchases), 0) as purchases
  from req r left join ad_days a on a.store_id = r.store_id and a.date between r.date_from and r.date_to
  group by r.request_id
),
st as (
  select request_id, 1 as stage_no, 'page_views' as stage, page_views as c, page_views, purchases from sums
  union all select request_id, 2, 'view_content', view_content, page_views, purchases from sums
  union all select request_id, 3, 'add_to_cart', add_to_cart, page_views, purchases from sums
  union all select request_id, 4, 'initiate_checkout', initiate_checkout, page_views, purchases from sums
  union all select request_id, 5, 'purchases', purchases, page_views, purchases from sums
)
select request_id, cast(stage_no as integer) as stage_no, stage, cast(c as bigint) as count,
  case when stage_no = 1 then (case when page_views > 0 then 1.0 else 0.0 end)
       else cast(c as double) / (case when page_views > 0 then page_views else 1 end) end as share_of_top,
  case when page_views > 0 then cast(purchases as double) / page_views else 0 end as conversion
from st
