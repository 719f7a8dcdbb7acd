-- Weekday by hour matrix of operations over the 30 days before 2026-06-01 UTC (registered databases).
WITH recent AS (
  SELECT t.db_id, (epoch_us(t.inicio) // 3600000000) % 24 AS hora, ((epoch_us(t.inicio) // 86400000000) + 3) % 7 + 1 AS dia_iso
  FROM tx_log t JOIN db_connections c ON c.id = t.db_id
  WHERE t.inicio >= TIMESTAMPTZ '2026-05-02 00:00:00+00' AND t.inicio <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
counts AS (SELECT dia_iso, hora, count(*) AS operaciones FROM recent GROUP BY dia_iso, hora)
SELECT dia_iso::INTEGER AS dia_iso,
       coalesce(sum(operaciones) FILTER (WHERE hora = 0), 0)::BIGINT AS h00,
       coalesce(sum(operaciones) FILTER (WHERE hora = 1), 0)::BIGINT AS h01,
       coalesce(sum(operaciones) FILTER (WHERE hora = 2), 0)::BIGINT AS h02,
       coalesce(sum(operaciones) FILTER (WHERE hora = 3), 0)::BIGINT AS h03,
       coalesce(sum(operaciones) FILTER (WHERE hora = 4), 0)::BIGINT AS h04,
       coalesce(sum(operaciones) FILTER (WHERE hora = 5), 0)::BIGINT AS h05,
       coalesce(sum(operaciones) FILTER (WHERE hora = 6), 0)::BIGINT AS h06,
       coalesce(sum(operaciones) FILTER (WHERE hora = 7), 0)::BIGINT AS h07,
       coalesce(sum(operaciones) FILTER (WHERE hora = 8), 0)::BIGINT AS h08,
       coalesce(sum(operaciones) FILTER (WHERE hora = 9), 0)::BIGINT AS h09,
       coalesce(sum(operaciones) FILTER (WHERE hora = 10), 0)::BIGINT AS h10,
       coalesce(sum(operaciones) FILTER (WHERE hora = 11), 0)::BIGINT AS h11,
       coalesce(sum(operaciones) FILTER (WHERE hora = 12), 0)::BIGINT AS h12,
       coalesce(sum(operaciones) FILTER (WHERE hora = 13), 0)::BIGINT AS h13,
       coalesce(sum(operaciones) FILTER (WHERE hora = 14), 0)::BIGINT AS h14,
       coalesce(sum(operaciones) FILTER (WHERE hora = 15), 0)::BIGINT AS h15,
       coalesce(sum(operaciones) FILTER (WHERE hora = 16), 0)::BIGINT AS h16,
       coalesce(sum(operaciones) FILTER (WHERE hora = 17), 0)::BIGINT AS h17,
       coalesce(sum(operaciones) FILTER (WHERE hora = 18), 0)::BIGINT AS h18,
       coalesce(sum(operaciones) FILTER (WHERE hora = 19), 0)::BIGINT AS h19,
       coalesce(sum(operaciones) FILTER (WHERE hora = 20), 0)::BIGINT AS h20,
       coalesce(sum(operaciones) FILTER (WHERE hora = 21), 0)::BIGINT AS h21,
       coalesce(sum(operaciones) FILTER (WHERE hora = 22), 0)::BIGINT AS h22,
       coalesce(sum(operaciones) FILTER (WHERE hora = 23), 0)::BIGINT AS h23
FROM counts GROUP BY dia_iso
