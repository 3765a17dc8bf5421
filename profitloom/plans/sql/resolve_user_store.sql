-- Default shop per user: the oldest shop of the user's account.
with ranked as (
  select account_id, store_id,
         row_number() over (partition by account_id order by created_at, store_id) as rn
  from shops
)
select p.user_id, p.account_id, r.store_id
from profiles p join ranked r on r.account_id = p.account_id and r.rn = 1
