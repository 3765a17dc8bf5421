-- Shared: the latest report per shop and day.
with r as ({{_ad_reports}}),
k as (
  select *, row_number() over (partition by store_id, date order by fetched_at desc, page_no desc, pos desc, sync_id desc) as rn
  from r where date is not null and store_id is not null
)
select store_id, date, spend, actions, sync_id, fetched_at from k where rn = 1
