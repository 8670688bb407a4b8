SELECT request_id, level, x, y, hex_pid, percent, difference
FROM shown
WHERE request_id IS NOT NULL
