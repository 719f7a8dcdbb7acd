-- Measured wait in whole milliseconds.
SELECT id, greatest(0, floor((epoch_us(fin) - epoch_us(inicio)) / 1000))::BIGINT AS measured_ms, wait_time
FROM tx_log
