-- Cost rules per shop with defaults for shops that never saved settings.
select s.store_id,
       coalesce(c.monthly_operational, 0)::decimal(12,2) as monthly_operational,
       case when c.store_id is null then 'none' else c.shipping_mode end as shipping_mode,
       coalesce(c.shipping_value, 0)::decimal(12,4) as shipping_value,
       coalesce(c.gateway_fee_percent_fallback, 0.029)::decimal(6,4) as fee_rate,
       s.revenue_goal,
       c.store_id is not null as has_settings
from shops s left join shop_settings c on c.store_id = s.store_id
