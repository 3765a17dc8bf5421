-- Per shop: status and public fields of its shop feed and ad feed.
with c as ({{feed_connections}}),
sh as (select * from c where provider = 'shopify'), fb as (select * from c where provider = 'facebook')
select s.store_id, sh.status as shop_status, sh.last_synced_at as shop_synced_at, sh.domain,
       fb.status as ad_status, fb.last_synced_at as ad_synced_at, fb.ad_account_id,
       not (coalesce(sh.status = 'connected', false) or coalesce(fb.status = 'connected', false)) as nothing_connected
from shops s left join sh on sh.store_id = s.store_id left join fb on fb.store_id = s.store_id
