-- One row per request and day of its current range.
with p as ({{resolve_periods}})
select request_id, store_id, cast(d as date) as date, cast(date_diff('day', date_from, cast(d as date)) + 1 as integer) as day_no
from (select request_id, store_id, date_from,
             unnest(generate_series(cast(date_from as timestamp), cast(date_to as timestamp), interval 1 day)) as d
      from p)
