-- Badge class and label of each order's raw status.
select order_id, financial_status as status,
  case when financial_status in ('paid', 'partially_refunded') then 'up'
       when financial_status in ('refunded', 'voided') then 'down' else 'flat' end as status_class,
  case when financial_status is null or financial_status = '' then '—'
       when financial_status = 'paid' then 'Aprovado' when financial_status = 'pending' then 'Pendente'
       when financial_status = 'refunded' then 'Reembolsado' when financial_status = 'voided' then 'Cancelado'
       when financial_status = 'partially_refunded' then 'Parcial' else financial_status end as status_label
from shop_orders
