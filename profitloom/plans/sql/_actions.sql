-- Shared: distinct actions (one row per action_id) in (at, action_id) order.
-- The event time column is exposed as event_at ("at" is a keyword).
select * exclude (copy_no) from (
  select action_id, "at" as event_at, user_id, store_id, action, payload,
         row_number() over (partition by action_id order by "at") as copy_no
  from app_actions
) where copy_no = 1
