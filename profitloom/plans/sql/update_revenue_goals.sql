-- Shops with the goal of their latest saved settings.
with s as ({{_saved_settings}})
select h.store_id, h.account_id, h.name, h.currency,
       case when s.store_id is null then h.revenue_goal
            else coalesce(try_cast(try_cast(trim(s.revenue_goal) as double) as decimal(12,2)), 0) end as revenue_goal,
       h.created_at
from shops h left join s on s.store_id = h.store_id
