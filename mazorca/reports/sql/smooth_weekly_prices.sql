-- uses: upsert_weekly_prices
WITH RECURSIVE smoothed AS (
    SELECT
        sender_id,
        id_grado,
        min(week_start) AS week_start,
        arg_min(valor_fob, week_start) AS valor_fob,
        arg_min(valor_fob, week_start) AS smoothed_price,
        max(week_start) AS last_week
    FROM upsert_weekly_prices
    GROUP BY sender_id, id_grado
    UNION ALL
    SELECT
        s.sender_id,
        s.id_grado,
        s.week_start + 7,
        q.valor_fob,
        if(
            q.valor_fob IS NULL,
            smoothed_price,
            0.3 * least(greatest(q.valor_fob, smoothed_price / 2), smoothed_price * 2)
                + 0.7 * smoothed_price),
        last_week
    FROM smoothed AS s
    LEFT JOIN upsert_weekly_prices AS q
        ON q.sender_id = s.sender_id AND q.id_grado = s.id_grado AND q.week_start = s.week_start + 7
    WHERE s.week_start < last_week
)
SELECT * EXCLUDE (last_week) FROM smoothed
