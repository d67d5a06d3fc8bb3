-- The policy limits of each state.
WITH limits AS (
    SELECT translate(
            regexp_replace(coalesce(accident_state, ''), '{outer_space}', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS accident_state,
        limit_name, if(isfinite(amount) AND amount > 0, amount, NULL) AS known
    FROM {reportable_requests} UNPIVOT INCLUDE NULLS (
        amount FOR limit_name IN (
            bi_per_person_limit, bi_per_occurrence_limit, pd_limit, um_per_person_limits, um_per_occurrence_limit
        )
    )
),
counted AS (SELECT *, count(known) OVER (PARTITION BY accident_state, limit_name, known) AS n FROM limits)
SELECT accident_state, limit_name, count(*) AS request_count, count(known) AS known_count, min(known) AS lowest,
    (list(known ORDER BY known NULLS LAST))[(count(known) + 1) // 2] AS median_limit,
    first(known ORDER BY n DESC, known) AS most_common, max(known) AS highest
FROM counted
GROUP BY ALL
