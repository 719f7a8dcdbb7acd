-- Operations per database, UTC hour and ISO weekday over the 30 days before 2026-06-01 UTC.
WITH recent AS (
  SELECT db_id, (epoch_us(inicio) // 3600000000) % 24 AS hora,
         ((epoch_us(inicio) // 86400000000) + 3) % 7 + 1 AS dia_iso
  FROM tx_log
  WHERE inicio >= TIMESTAMPTZ '2026-05-02 00:00:00+00' AND inicio <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
)
SELECT r.db_id, c.nombre, r.hora::INTEGER AS hora, r.dia_iso::INTEGER AS dia_iso,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][r.dia_iso] AS dia, count(*)::BIGINT AS operaciones
FROM recent r JOIN db_connections c ON c.id = r.db_id
GROUP BY r.db_id, c.nombre, r.hora, r.dia_iso
