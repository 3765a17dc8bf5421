-- Products ranked per shop by units sold, then title (binary, nulls last), then id.
with st as ({{product_stats}})
select store_id,
       cast(row_number() over (partition by store_id order by units_sold desc, title asc nulls last, product_id) as integer) as rank,
       product_id, title, units_sold, variants_with_cost, variants_total, cost_min, cost_max, cost_state
from st
