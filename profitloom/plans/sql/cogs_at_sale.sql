-- Monthly profit per shop with each line at the latest cost set by hand for its variant until the sale.
with m as ({{monthly_pnl}}), a as ({{_actions}}),
s as (
  select l.line_id, o.store_id, coalesce(o.processed_at, o.created_at_shop) as sold, l.unit_cost, l.quantity,
         v.store_id as variant_store, v.product_id
  from shop_orders o join order_lines l on l.order_id = o.order_id
  left join variants v on v.variant_id = l.variant_id and v.store_id = l.store_id
  where o.financial_status is null or o.financial_status <> 'cancelled'
),
e as (
  select s.line_id, coalesce(try_cast(json_extract_string(a.payload, '$.cost') as decimal(12,2)), 0) as cost,
         row_number() over (partition by s.line_id order by a.event_at desc, a.action_id desc) as rn
  from s join a on a.store_id = s.variant_store and a.event_at <= s.sold
  where a.action = 'apply_cost_all' or (a.action = 'set_product_cost' and json_extract_string(a.payload, '$.product_id') <> ''
                                        and json_extract_string(a.payload, '$.product_id') = s.product_id)
),
c as (
  select s.store_id, cast(date_trunc('month', timezone('UTC', s.sold)) as date) as month,
         cast(sum(coalesce(e.cost, s.unit_cost) * s.quantity) as double) as cogs
  from s left join e on e.line_id = s.line_id and e.rn = 1 group by 1, 2
)
select m.store_id, m.month, m.cogs, coalesce(c.cogs, 0) as cogs_at_sale, m.profit, m.profit + m.cogs - coalesce(c.cogs, 0) as profit_at_sale
from m left join c on c.store_id = m.store_id and c.month = m.month
