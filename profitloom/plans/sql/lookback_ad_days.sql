-- Stored ad days within 90 days up to the UTC date of the newest stored update.
with d as (select cast(timezone('UTC', max(updated_at)) as date) as d from ad_days)
select a.* from ad_days a, d where a.date between d.d - 90 and d.d
