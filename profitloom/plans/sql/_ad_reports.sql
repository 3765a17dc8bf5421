-- Shared: daily report elements of ad insight pages from sync calls without an error page.
with pg as (
  select sync_id, store_id, fetched_at, page_no, body from feed_pages where feed = 'ad_insights' and json_valid(body)
), failed as (
  select distinct sync_id from pg where json_extract(body, '$.error') is not null and json_type(body, '$.error') <> 'NULL'
), p as (
  select sync_id, store_id, fetched_at, page_no, json_extract(body, '$.data[*]') as l
  from pg where sync_id not in (select sync_id from failed)
), e as (
  select sync_id, store_id, fetched_at, page_no, unnest(l) as el, generate_subscripts(l, 1) - 1 as pos from p
)
select store_id,
  case when regexp_full_match(json_extract_string(el, '$.date_start'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       then try_cast(json_extract_string(el, '$.date_start') as date) end as date,
  coalesce(try_cast(json_extract_string(el, '$.spend') as decimal(12,2)), 0) as spend,
  json_extract(el, '$.actions[*]') as actions, sync_id, fetched_at, page_no, pos
from e
