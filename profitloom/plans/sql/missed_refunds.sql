-- Stored orders whose issued refunds, each refund id counted once, exceed their refunded amount.
with n as (
  select distinct on (body->>'id') body->>'order_id' as order_id, coalesce(try_cast(body->>'created_at' as timestamptz), landed_at) as created_at,
         coalesce(list_sum(list_transform(from_json(body->'transactions', '[{"amount":"VARCHAR"}]'),
                                          lambda x: coalesce(try_cast(x.amount as decimal(12,2)), 0))), 0) as amount
  from refund_events where body->>'id' is not null order by body->>'id', landed_at, delivery_id
),
i as (
  select order_id, cast(sum(amount) as decimal(22,2)) as issued, count(*) as refunds, max(created_at) as last_refund_at
  from n where order_id is not null group by order_id
)
select o.order_id, o.store_id, cast(timezone('UTC', coalesce(o.processed_at, o.created_at_shop)) as date) as order_date,
       o.refunded_amount, i.issued, cast(i.issued - o.refunded_amount as decimal(22,2)) as missing, i.refunds, i.last_refund_at
from shop_orders o join i on i.order_id = o.order_id where i.issued > o.refunded_amount
