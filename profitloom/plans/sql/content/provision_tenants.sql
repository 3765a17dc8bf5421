-- New tenants of users not yet in profiles, from their first signup that names a workspace, without the generated ids.
with a as ({{_actions}}),
s as (
  select user_id, event_at, action_id, split_part(json_extract_string(payload, '$.email'), '@', 1) as local,
         trim(json_extract_string(json_extract_string(payload, '$.raw_user_meta_data'), '$.workspace_name')) as named
  from a where action = 'signup' and user_id is not null and user_id not in (select user_id from profiles)
),
w as (
  select *, case when named <> '' then named when local <> '' then local end as workspace from s
)
select user_id, arg_min(workspace, (event_at, action_id)) as workspace, 'owner' as role, 'GBP' as currency,
       cast(0 as decimal(12,2)) as revenue_goal
from w where workspace is not null group by user_id
