-- Action types of the winning reports, the last duplicate of a type winning.
with w as ({{_winning_reports}}),
a as (select store_id, date, unnest(actions) as a, generate_subscripts(actions, 1) as apos from w),
t as (
  select store_id, date, json_extract_string(a, '$.action_type') as action_type,
         json_extract_string(a, '$.value') as value_text,
         row_number() over (partition by store_id, date, json_extract_string(a, '$.action_type') order by apos desc) as rn
  from a
)
select store_id, date, action_type, coalesce(try_cast(value_text as double), 0) as value
from t where rn = 1 and action_type is not null
