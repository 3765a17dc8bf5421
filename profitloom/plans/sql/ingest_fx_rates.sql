-- Latest rate per base and target from each base's newest fx page.
with p as (
  select sync_id, fetched_at, json_extract_string(body, '$.base') as base, json_extract(body, '$.rates') as rates
  from feed_pages where feed = 'fx' and json_valid(body)
), n as (
  select *, row_number() over (partition by base order by fetched_at desc, sync_id desc) as rn from p where base is not null
), k as (
  select base, fetched_at, rates, unnest(json_keys(rates)) as target from n where rn = 1 and json_type(rates) = 'OBJECT'
)
select base, target, cast(json_extract(rates, '$."' || target || '"') as double) as rate, fetched_at
from k
where json_type(rates, '$."' || target || '"') in ('BIGINT', 'UBIGINT', 'DOUBLE') and target <> base
union all
select base, base, 1.0, fetched_at from n where rn = 1
