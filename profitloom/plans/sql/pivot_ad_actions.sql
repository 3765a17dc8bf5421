-- Five funnel counters per shop and day of the winning reports.
with w as ({{_winning_reports}}), a as ({{ingest_ad_actions}}),
s as (
  select store_id, date,
    sum(value) filter (where action_type = 'landing_page_view') as page_views,
    sum(value) filter (where action_type in ('view_content', 'omni_view_content', 'offsite_conversion.fb_pixel_view_content')) as view_content,
    sum(value) filter (where action_type in ('add_to_cart', 'omni_add_to_cart', 'offsite_conversion.fb_pixel_add_to_cart')) as add_to_cart,
    sum(value) filter (where action_type in ('initiate_checkout', 'omni_initiated_checkout', 'offsite_conversion.fb_pixel_initiate_checkout')) as initiate_checkout,
    sum(value) filter (where action_type in ('purchase', 'omni_purchase', 'offsite_conversion.fb_pixel_purchase')) as purchases
  from a group by store_id, date
)
select w.store_id, w.date,
  cast(coalesce(trunc(s.page_views), 0) as bigint) as page_views, cast(coalesce(trunc(s.view_content), 0) as bigint) as view_content,
  cast(coalesce(trunc(s.add_to_cart), 0) as bigint) as add_to_cart,
  cast(coalesce(trunc(s.initiate_checkout), 0) as bigint) as initiate_checkout,
  cast(coalesce(trunc(s.purchases), 0) as bigint) as purchases
from w left join s on s.store_id = w.store_id and s.date = w.date
