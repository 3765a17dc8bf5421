-- Shared: per shop and day, revenue and costs of counted orders, ad spend and adjustments.
with o as ({{_order_facts}}), es as ({{effective_settings}}),
od as (
  select o.store_id, o.order_date as d, sum(o.revenue) as revenue,
         sum(o.cogs + o.total_tax
             + case when o.transaction_fee > 0 then o.transaction_fee else o.revenue * es.fee_rate end
             + case es.shipping_mode when 'flat' then es.shipping_value when 'percent' then o.revenue * es.shipping_value else 0 end) as costs
  from o join es on es.store_id = o.store_id
  where o.counted and o.order_date is not null
  group by 1, 2
),
ad as (select store_id, date as d, sum(spend) as costs from ad_days group by 1, 2),
aj as (select store_id, date as d, sum(amount) as costs from adjustments group by 1, 2),
u as (
  select store_id, d, cast(revenue as decimal(38,6)) as revenue, cast(costs as decimal(38,6)) as costs from od
  union all select store_id, d, cast(0 as decimal(38,6)), cast(costs as decimal(38,6)) from ad
  union all select store_id, d, cast(0 as decimal(38,6)), cast(costs as decimal(38,6)) from aj
)
select store_id, d, sum(revenue) as revenue, sum(costs) as costs from u group by 1, 2
