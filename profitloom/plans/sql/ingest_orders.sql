-- Latest landed version of every order, typed.
with v as ({{_order_versions}})
select order_id, store_id, order_name, created_at_shop, processed_at, financial_status, total, subtotal,
       total_discounts, total_tax, currency, gateway, cast(refunded_amount as decimal(12,2)) as refunded_amount,
       sync_id, fetched_at
from v where version_rank = 1
