-- Profit and loss per account and month in GBP: order money at the order currency's rate, line costs at the shop's.
with es as ({{effective_settings}}), m as ({{monthly_pnl}}),
r as (select base, rate from ({{ingest_fx_rates}}) where target = 'GBP' and base <> 'GBP' union all select 'GBP', 1.0),
o as (
  select o.store_id, cast(date_trunc('month', timezone('UTC', coalesce(o.processed_at, o.created_at_shop))) as date) as month,
         cast(o.total - o.refunded_amount as double) * coalesce(r.rate, 1) as revenue,
         cast(o.transaction_fee as double) * coalesce(r.rate, 1) as fee, cast(o.total_tax as double) * coalesce(r.rate, 1) as tax,
         case when r.rate is null then 1 else 0 end as unconverted
  from shop_orders o left join r on r.base = o.currency
  where o.financial_status is null or o.financial_status <> 'cancelled'
),
s as (
  select o.store_id, o.month, sum(o.revenue) as revenue, sum(o.tax) as tax, sum(o.unconverted) as unconverted,
         sum(case when o.fee > 0 then o.fee else o.revenue * es.fee_rate end) as fees,
         sum(case es.shipping_mode when 'flat' then es.shipping_value when 'percent' then o.revenue * es.shipping_value else 0 end) as shipping
  from o join es on es.store_id = o.store_id group by 1, 2
),
t as (
  select h.account_id, m.month, count(*) as shops, sum(coalesce(s.revenue, 0)) as revenue, sum(m.cogs * coalesce(r.rate, 1)) as cogs,
         sum(m.ad_spend) as ad_spend, sum(coalesce(s.fees, 0)) as gateway_fees, sum(coalesce(s.shipping, 0)) as shipping,
         sum(m.operational) as operational, sum(coalesce(s.tax, 0)) as tax, sum(m.extras) as extras,
         cast(sum(m.orders) as bigint) as orders, cast(sum(coalesce(s.unconverted, 0)) as bigint) as unconverted_orders
  from m join shops h on h.store_id = m.store_id left join r on r.base = h.currency
  left join s on s.store_id = m.store_id and s.month = m.month group by 1, 2
)
select account_id, month, shops, revenue, cogs, ad_spend, gateway_fees, shipping, operational, tax, extras,
       cogs + ad_spend + gateway_fees + shipping + operational + tax + extras as total_costs,
       revenue - (cogs + ad_spend + gateway_fees + shipping + operational + tax + extras) as profit, orders, unconverted_orders
from t
