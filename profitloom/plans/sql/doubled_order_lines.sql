-- Orders all of whose lines occur an even number of times and are worth more than the order before discounts.
with copies as (
  select order_id, quantity, unit_price, unit_cost, count(*) as n from order_lines
  group by order_id, store_id, product_id, variant_id, title, quantity, unit_price, unit_cost
),
sums as (
  select order_id, cast(sum(n) as bigint) as lines, cast(sum(n // 2) as bigint) as surplus_lines,
         cast(sum(quantity * (n // 2)) as bigint) as surplus_units,
         cast(sum(unit_cost * quantity * (n // 2)) as decimal(22,2)) as surplus_cogs, sum(unit_price * quantity * n) as worth
  from copies group by order_id having bool_and(n % 2 = 0)
)
select o.order_id, o.store_id, cast(timezone('UTC', coalesce(o.processed_at, o.created_at_shop)) as date) as order_date,
       s.lines, s.surplus_lines, s.surplus_units, s.surplus_cogs
from shop_orders o join sums s using (order_id) where s.worth > o.subtotal + o.total_discounts
