-- Monthly overhead prorated over each request's range.
with p as ({{resolve_periods}}),
es as ({{effective_settings}}),
days as (
  select p.request_id, p.store_id, p.days, es.monthly_operational,
         cast(unnest(generate_series(cast(p.date_from as timestamp), cast(p.date_to as timestamp), interval 1 day)) as date) as d
  from p join es on es.store_id = p.store_id
)
select request_id, store_id, days, sum(cast(monthly_operational as double) / day(last_day(d))) as operational
from days group by request_id, store_id, days
