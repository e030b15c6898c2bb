-- uses: upsert_weekly_prices
WITH complete AS (
    SELECT week_start, sender_id, list(valor_fob ORDER BY id_grado) AS prices
    FROM upsert_weekly_prices
    GROUP BY ALL
    HAVING count(*) = 3
)
SELECT
    week_start,
    count(*) AS n_senders,
    median(prices[1] / prices[2]) AS premium_over_2,
    median(prices[1] / prices[3]) AS premium_over_3,
    count(*) FILTER (prices[1] < prices[2] OR prices[2] < prices[3]) AS n_inverted
FROM complete
GROUP BY week_start
