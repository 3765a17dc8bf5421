-- One current row per shop and provider from the connection event log.
with a as ({{_actions}}),
e as (
  select store_id, json_extract_string(payload, '$.provider') as provider, action, event_at, action_id,
         json_extract_string(payload, '$.detail') as detail,
         json_extract_string(payload, '$.shop_domain') as shop_domain,
         json_extract_string(payload, '$.ad_account_id') as ad_account_id
  from a where action in ('connect', 'connecting', 'sync', 'error', 'disconnect')
    and store_id is not null and json_extract_string(payload, '$.provider') is not null
),
opened as (
  select store_id, provider, min((event_at, action_id)) as first_open
  from e where action in ('connect', 'connecting', 'error') group by 1, 2
),
ev as (select e.* from e join opened o using (store_id, provider)),
status as (
  select store_id, provider, action as last_action,
         row_number() over (partition by store_id, provider order by event_at desc, action_id desc) as rn
  from ev where action <> 'sync'
),
stamp as (
  select e.store_id, e.provider, e.action as stamp_action, e.event_at as stamp_at, (e.event_at, e.action_id) >= o.first_open as effective,
         row_number() over (partition by e.store_id, e.provider order by e.event_at desc, e.action_id desc) as rn
  from ev e join opened o using (store_id, provider) where e.action in ('connect', 'sync', 'error')
),
err as (
  select store_id, provider, detail, row_number() over (partition by store_id, provider order by event_at desc, action_id desc) as rn
  from ev where action = 'error'
),
dom as (
  select store_id, provider, shop_domain, row_number() over (partition by store_id, provider order by event_at desc, action_id desc) as rn
  from ev where shop_domain is not null
),
acc as (
  select store_id, provider, ad_account_id, row_number() over (partition by store_id, provider order by event_at desc, action_id desc) as rn
  from ev where ad_account_id is not null
),
d as (
  select store_id, provider,
    regexp_replace(regexp_replace(trim(shop_domain, E' \t\n\r'), '^https?://', ''), '/$', '') as d
  from dom where rn = 1
)
select o.store_id, o.provider,
  case s.last_action when 'connect' then 'connected' when 'connecting' then 'connecting' when 'error' then 'error'
       when 'disconnect' then 'disconnected' end as status,
  case when t.effective and t.stamp_action <> 'error' then t.stamp_at end as last_synced_at,
  r.detail,
  case when regexp_matches(d.d, 'admin\.shopify\.com/store/[^/]+') then regexp_extract(d.d, 'admin\.shopify\.com/store/([^/]+)', 1) || '.myshopify.com'
       when d.d <> '' and not contains(d.d, '.') then d.d || '.myshopify.com' else d.d end as domain,
  case when c.ad_account_id is null then null when starts_with(c.ad_account_id, 'act_') then c.ad_account_id
       else 'act_' || c.ad_account_id end as ad_account_id
from opened o
left join status s on s.store_id = o.store_id and s.provider = o.provider and s.rn = 1
left join stamp t on t.store_id = o.store_id and t.provider = o.provider and t.rn = 1
left join err r on r.store_id = o.store_id and r.provider = o.provider and r.rn = 1
left join d on d.store_id = o.store_id and d.provider = o.provider
left join acc c on c.store_id = o.store_id and c.provider = o.provider and c.rn = 1
