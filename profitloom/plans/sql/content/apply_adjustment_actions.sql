-- Adjustments after adds and deletes from the action log, without the generated ids of new rows.
with a as ({{_actions}}),
dels as (
  select store_id, try_cast(try_cast(trim(json_extract_string(payload, '$.adjustment_id'), E' \t\n\r') as double) as bigint) as adjustment_id
  from a where action = 'delete_adjustment'
),
adds as (
  select store_id, event_at,
    case when regexp_full_match(trim(json_extract_string(payload, '$.date'), E' \t\n\r'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         then try_cast(trim(json_extract_string(payload, '$.date'), E' \t\n\r') as date) end as date,
    trim(coalesce(json_extract_string(payload, '$.label'), ''), E' \t\n\r') as label,
    try_cast(try_cast(trim(json_extract_string(payload, '$.amount'), E' \t\n\r') as double) as decimal(12,2)) as amount
  from a where action = 'add_adjustment' and store_id is not null
)
select store_id, date, label, amount, created_at from adjustments j
where not exists (select 1 from dels d where d.store_id = j.store_id and d.adjustment_id = j.adjustment_id and d.adjustment_id <> 0)
union all
select store_id, date, label, amount, event_at as created_at from adds where date is not null and amount is not null and amount <> 0
