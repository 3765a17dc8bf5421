-- Order-list profit: fallback fee always, no ad or overhead cost.
with o as ({{_order_facts}}), es as ({{effective_settings}}),
x as (
  select o.order_id, o.store_id, o.revenue, o.cogs, o.total_tax as tax,
         o.revenue * coalesce(es.fee_rate, 0.029) as fee,
         case coalesce(es.shipping_mode, 'none') when 'flat' then es.shipping_value
              when 'percent' then o.revenue * es.shipping_value else 0 end as shipping
  from o left join es on es.store_id = o.store_id
)
select order_id, store_id, cast(revenue as double) as revenue, cast(cogs as double) as cogs,
       cast(shipping as double) as shipping, cast(fee as double) as fee, cast(tax as double) as tax,
       cast(revenue - cogs - shipping - fee - tax as double) as profit, (revenue - cogs - shipping - fee - tax) < 0 as loss
from x
