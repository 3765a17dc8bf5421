-- Stored orders created within 90 x 24 hours before the newest stored fetch time.
select * from shop_orders
where created_at_shop >= (select max(fetched_at) from shop_orders) - interval 2160 hours
