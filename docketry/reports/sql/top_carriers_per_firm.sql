-- Each firm's three main carriers per year.
WITH counts AS (
    SELECT sending_firm, year(demand_uploaded_date)::INT AS upload_year, recipient_carrier, count(*) AS n
    FROM {demands_uploaded} WHERE sending_firm IS NOT NULL AND recipient_carrier IS NOT NULL GROUP BY ALL
)
SELECT sending_firm, upload_year, (row_number() OVER (w ORDER BY n DESC, recipient_carrier))::INT AS carrier_rank,
    recipient_carrier, n AS demand_count, n / sum(n) OVER w AS demand_share
FROM counts
WINDOW w AS (PARTITION BY sending_firm, upload_year)
QUALIFY carrier_rank <= 3
