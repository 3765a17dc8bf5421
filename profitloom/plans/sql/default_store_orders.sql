-- Orders of shops that are some user's default shop.
with us as ({{resolve_user_store}})
select order_id, store_id from shop_orders where store_id in (select store_id from us)
