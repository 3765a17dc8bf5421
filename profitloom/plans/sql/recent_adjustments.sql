-- Newest 50 adjustments per shop.
select * from (
  select store_id,
         cast(row_number() over (partition by store_id order by date desc, adjustment_id desc) as integer) as rank,
         adjustment_id, date, label, amount
  from adjustments
) where rank <= 50
