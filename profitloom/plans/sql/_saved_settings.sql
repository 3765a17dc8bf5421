-- Shared: the latest save_settings action per shop with its payload fields.
with a as ({{_actions}}),
s as (
  select store_id, event_at, action_id, payload,
         row_number() over (partition by store_id order by event_at desc, action_id desc) as rn
  from a where action = 'save_settings' and store_id is not null
)
select store_id, event_at,
  json_extract_string(payload, '$.channel') as channel,
  json_extract_string(payload, '$.monthly_operational') as monthly_operational,
  json_extract_string(payload, '$.shipping_mode') as shipping_mode,
  json_extract_string(payload, '$.shipping_value') as shipping_value,
  json_extract_string(payload, '$.gateway_fee') as gateway_fee,
  json_extract_string(payload, '$.revenue_goal') as revenue_goal
from s where rn = 1
