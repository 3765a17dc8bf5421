-- Shop cost rules after the latest saved settings of each shop replace its row.
with s as ({{_saved_settings}}),
n as (
  select store_id,
    coalesce(try_cast(try_cast(trim(monthly_operational) as double) as decimal(12,2)), 0) as monthly_operational,
    case when channel = 'api' then (case when shipping_mode in ('none', 'flat', 'percent') then shipping_mode else 'none' end)
         else (case when coalesce(shipping_mode, '') = '' then 'none' else shipping_mode end) end as shipping_mode,
    coalesce(try_cast(try_cast(trim(shipping_value) as double) as decimal(12,4)), 0) as shipping_value,
    case when channel = 'api'
         then (case when coalesce(try_cast(trim(gateway_fee) as double), 0) = 0 then 0.029
                    else try_cast(try_cast(trim(gateway_fee) as double) as decimal(6,4)) end)
         else coalesce(try_cast(try_cast(trim(gateway_fee) as double) / 100 as decimal(6,4)), 0) end as fee,
    event_at as updated_at
  from s
)
select store_id, monthly_operational, shipping_mode, shipping_value,
       cast(coalesce(fee, 0) as decimal(6,4)) as gateway_fee_percent_fallback, updated_at
from n
union all
select * from shop_settings where store_id not in (select store_id from n)
