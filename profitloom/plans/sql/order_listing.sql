-- Newest 100 orders per shop with the order list's profit and status badge.
with op as ({{order_profit}}), o as ({{_order_facts}}), cs as ({{classify_order_status}}),
ranked as (
  select order_id, store_id, order_name, processed_at, financial_status, gateway,
         row_number() over (partition by store_id order by processed_at desc nulls last, order_id) as rank
  from shop_orders
)
select r.store_id, cast(r.rank as integer) as rank, r.order_id,
       case when r.order_name is null or r.order_name = '' then '#' || r.order_id else r.order_name end as name,
       r.processed_at, r.financial_status as status, r.gateway, op.revenue, op.cogs, cast(o.units as bigint) as units,
       cast(o.item_count as bigint) as item_count, op.shipping, op.fee, op.tax, op.profit, op.loss,
       cs.status_class, cs.status_label
from ranked r join op on op.order_id = r.order_id join o on o.order_id = r.order_id join cs on cs.order_id = r.order_id
where r.rank <= 100
