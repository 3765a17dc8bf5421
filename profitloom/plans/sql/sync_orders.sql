-- Stored orders after applying the latest landed version of every order.
with v as ({{_order_versions}}),
b as (select * from v where version_rank = 1),
j as (
  select coalesce(t.order_id, b.order_id) as order_id, t.order_id is not null as stored, b.order_id is not null as landed,
         (b.order_id is not null and (t.order_id is null or not coalesce(t.fetched_at > b.fetched_at, false))) as take,
         t.store_id as t_store_id, t.order_name as t_order_name, t.created_at_shop as t_created_at_shop,
         t.processed_at as t_processed_at, t.financial_status as t_financial_status, t.total as t_total,
         t.subtotal as t_subtotal, t.total_discounts as t_total_discounts, t.total_tax as t_total_tax,
         t.currency as t_currency, t.gateway as t_gateway, t.transaction_fee as t_transaction_fee,
         t.refunded_amount as t_refunded_amount, t.fetched_at as t_fetched_at,
         b.store_id as b_store_id, b.order_name as b_order_name, b.created_at_shop as b_created_at_shop,
         b.processed_at as b_processed_at, b.financial_status as b_financial_status, b.total as b_total,
         b.subtotal as b_subtotal, b.total_discounts as b_total_discounts, b.total_tax as b_total_tax,
         b.currency as b_currency, b.gateway as b_gateway, b.refunded_amount as b_refunded_amount,
         b.fetched_at as b_fetched_at
  from shop_orders t full outer join b on b.order_id = t.order_id
)
select order_id,
  case when stored then t_store_id else b_store_id end as store_id,
  case when take then b_order_name else t_order_name end as order_name,
  case when stored then t_created_at_shop else b_created_at_shop end as created_at_shop,
  case when take then b_processed_at else t_processed_at end as processed_at,
  case when take then b_financial_status else t_financial_status end as financial_status,
  case when take then b_total else t_total end as total,
  case when take then b_subtotal else t_subtotal end as subtotal,
  case when take then b_total_discounts else t_total_discounts end as total_discounts,
  case when take then b_total_tax else t_total_tax end as total_tax,
  case when stored then t_currency else b_currency end as currency,
  case when take then b_gateway else t_gateway end as gateway,
  case when stored then t_transaction_fee else 0 end as transaction_fee,
  cast(case when take then b_refunded_amount else t_refunded_amount end as decimal(12,2)) as refunded_amount,
  case when take then b_fetched_at else t_fetched_at end as fetched_at
from j
