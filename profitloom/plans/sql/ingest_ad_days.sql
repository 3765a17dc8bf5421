-- One row per shop and day from successful sync calls, latest report winning.
with w as ({{_winning_reports}})
select store_id, date, spend, cast(coalesce(len(actions), 0) as integer) as n_actions, sync_id, fetched_at from w
