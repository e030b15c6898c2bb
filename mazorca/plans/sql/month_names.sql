-- The Spanish month names with their numbers.
SELECT
    unnest([
        'enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio',
        'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'
    ]) AS month_name,
    unnest(generate_series(1, 12))::INT AS month_no
