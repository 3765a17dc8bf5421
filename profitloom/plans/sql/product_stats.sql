-- Per product: variant counts, cost range, last cost change, all-time units sold and cost state.
with v as (
  select product_id, count(*) as n, count(*) filter (where cost > 0) as costed, min(cost) as cmin, max(cost) as cmax,
         max(updated_at) as upd
  from variants group by product_id
),
s as (select product_id, sum(quantity) as units from order_lines where product_id is not null group by product_id),
x as (
  select p.product_id, p.store_id, p.title, p.image, cast(coalesce(v.n, 0) as bigint) as variants_total,
         cast(coalesce(v.costed, 0) as bigint) as variants_with_cost, coalesce(v.cmin, 0) as cost_min,
         coalesce(v.cmax, 0) as cost_max, v.upd as cost_updated_at, cast(coalesce(s.units, 0) as bigint) as units_sold
  from products p left join v on v.product_id = p.product_id left join s on s.product_id = p.product_id
)
select *, case when cost_max = 0 then 'none' when cost_min = cost_max then 'single' else 'range' end as cost_state from x
