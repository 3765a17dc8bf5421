-- Current and previous range and display currency of every dashboard request.
with ranked as (
  select account_id, store_id,
         row_number() over (partition by account_id order by created_at, store_id) as rn
  from shops
), us as (
  select p.user_id, r.store_id from profiles p join ranked r on r.account_id = p.account_id and r.rn = 1
), base as (
  select q.request_id,
         coalesce(q.store_id, us.store_id) as store_id,
         cast(timezone('UTC', q.requested_at) as date) as as_of,
         case when q.period in ('today','yesterday','7d','30d','this_month','last_month','custom') then q.period else '30d' end as period,
         case when regexp_full_match(q.date_from, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(q.date_from as date) end as f0,
         case when regexp_full_match(q.date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_cast(q.date_to as date) end as t0,
         case when q.currency in ('GBP','USD','EUR','BRL') then q.currency else 'GBP' end as currency
  from report_requests q left join us on us.user_id = q.user_id
), b2 as (
  select *, coalesce(f0, as_of) as cf, coalesce(t0, as_of) as ct,
         cast(date_trunc('month', as_of) as date) as ms
  from base
), rng as (
  select request_id, store_id, as_of, period, currency,
    case period when 'today' then as_of when 'yesterday' then as_of - 1 when '7d' then as_of - 6
      when '30d' then as_of - 29 when 'this_month' then ms
      when 'last_month' then cast(ms - interval 1 month as date) else least(cf, ct) end as date_from,
    case period when 'yesterday' then as_of - 1 when 'last_month' then ms - 1
      when 'custom' then greatest(cf, ct) else as_of end as date_to
  from b2
)
select request_id, store_id, as_of, period, date_from, date_to,
       cast(date_to - date_from + 1 as integer) as days,
       date_from - cast(date_to - date_from + 1 as integer) as prev_from,
       date_from - 1 as prev_to, currency
from rng
