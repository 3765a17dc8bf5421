-- Stored ad spend after reported days of successful sync calls replace stored rows.
with w as ({{_winning_reports}}), p as ({{pivot_ad_actions}}), c as ({{convert_ad_spend}}),
rep as (
  select w.store_id, w.date, c.spend_gbp as spend, cast(p.page_views as integer) as page_views,
         cast(p.view_content as integer) as view_content, cast(p.add_to_cart as integer) as add_to_cart,
         cast(p.initiate_checkout as integer) as initiate_checkout, cast(p.purchases as integer) as purchases,
         w.fetched_at as updated_at, c.fx_missing
  from w join p on p.store_id = w.store_id and p.date = w.date join c on c.store_id = w.store_id and c.date = w.date
)
select * from rep
union all
select a.*, cast(null as boolean) as fx_missing from ad_days a
where not exists (select 1 from rep r where r.store_id = a.store_id and r.date = a.date)
