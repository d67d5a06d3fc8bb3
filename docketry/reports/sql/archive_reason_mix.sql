-- The archive reasons of each month.
WITH counts AS (
    SELECT strftime(demand_archived_date, '%Y-%m') AS month,
        trim(regexp_replace(
            translate(last_archive_reason, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{space}+',
            ' ', 'g'
        )) AS archive_reason,
        count(*) AS archived, count(DISTINCT sending_firm) AS firm_count
    FROM {demands_archived} GROUP BY ALL
)
SELECT *, archived / sum(archived) OVER (PARTITION BY month) AS month_share FROM counts
