-- uses: price_offers
SELECT sender_id, id_grado, week_start, anio, semana, valor_fob, file_id
FROM price_offers
QUALIFY row_number() OVER (
    PARTITION BY sender_id, id_grado, week_start
    ORDER BY received_at DESC, file_id DESC, line_no DESC
) = 1
