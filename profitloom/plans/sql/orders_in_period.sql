-- Orders of each request's shop dated inside its range, any status.
with p as ({{resolve_periods}}), o as ({{_order_facts}})
select p.request_id, o.order_id, o.order_date, o.counted
from p join o on o.store_id = p.store_id and o.order_date between p.date_from and p.date_to
