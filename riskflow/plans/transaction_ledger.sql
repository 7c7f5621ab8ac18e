with versions as (
    select *, count(*) as copies from txns group by all
), dated as (
    select *, loaded_at = max(loaded_at) over (partition by transaction_id) as is_current from versions
), folded as (
    select transaction_id, cast(sum(copies) as bigint) as n_rows, count(*) as n_versions,
           count(*) filter (where is_current) as n_current
    from dated group by transaction_id
)
select f.transaction_id,
       case when n_current > 1 then 'conflicting' when d.client_id is null then 'no_client' else 'clean' end as status,
       f.n_rows, f.n_versions,
       d.client_id, d.product_id, d.amount, d.days_since, d.channel, d.memo, d.posted_at, d.loaded_at
from folded f
left join dated d on d.transaction_id = f.transaction_id and d.is_current and f.n_current = 1
