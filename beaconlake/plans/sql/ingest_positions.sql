-- Position rows with every required message field.
SELECT * FROM positions
WHERE ts IS NOT NULL AND src_call IS NOT NULL AND dst_call IS NOT NULL AND receiver IS NOT NULL
  AND receiver_time IS NOT NULL AND symbol_table IS NOT NULL AND symbol_code IS NOT NULL
