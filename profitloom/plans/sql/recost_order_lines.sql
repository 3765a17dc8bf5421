-- Order lines re-costed from the current variant cost of the same shop.
select l.line_id, l.order_id, l.store_id, l.variant_id, l.quantity, l.unit_cost as old_unit_cost,
       coalesce(v.cost, 0) as unit_cost
from order_lines l left join variants v on v.variant_id = l.variant_id and v.store_id = l.store_id
