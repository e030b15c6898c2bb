SELECT DISTINCT sender_id, id_exportacion, id_pais, id_periodo, peso, fob FROM export_rows
