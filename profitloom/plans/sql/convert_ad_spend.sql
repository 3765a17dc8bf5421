-- Winning ad days converted from the ad account currency to GBP.
with w as ({{_winning_reports}}), fx as ({{ingest_fx_rates}}),
acc as (
  select sync_id, json_extract_string(body, '$.currency') as currency,
         row_number() over (partition by sync_id order by fetched_at desc, page_no desc) as rn
  from feed_pages where feed = 'ad_account' and json_valid(body) and json_extract_string(body, '$.currency') is not null
),
d as (
  select w.store_id, w.date, coalesce(a.currency, 'GBP') as currency, w.spend
  from w left join acc a on a.sync_id = w.sync_id and a.rn = 1
),
r as (
  select d.*, fx.rate as fx_rate
  from d left join fx on fx.base = d.currency and fx.target = 'GBP'
)
select store_id, date, currency, spend as raw_spend,
  case when currency = 'GBP' then 1.0 else coalesce(fx_rate, 1.0) end as rate,
  cast(round(spend * cast(case when currency = 'GBP' then 1.0 else coalesce(fx_rate, 1.0) end as decimal(20,10)), 2) as decimal(12,2)) as spend_gbp,
  (currency <> 'GBP' and fx_rate is null) as fx_missing
from r
