-- Per-order economics under the shop's effective settings (defaults for unknown shops).
with o as ({{_order_facts}}), es as ({{effective_settings}})
select o.order_id, o.store_id, o.order_date, o.counted, cast(o.revenue as decimal(14,2)) as revenue,
       cast(o.cogs as decimal(22,2)) as cogs, cast(o.units as bigint) as units, cast(o.item_count as bigint) as item_count,
       cast(case when o.transaction_fee > 0 then o.transaction_fee else o.revenue * coalesce(es.fee_rate, 0.029) end as double) as fee,
       cast(case coalesce(es.shipping_mode, 'none') when 'flat' then es.shipping_value
            when 'percent' then o.revenue * es.shipping_value else 0 end as double) as shipping,
       o.total_tax as tax
from o left join es on es.store_id = o.store_id
