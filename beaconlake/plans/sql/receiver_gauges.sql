-- Latest gauge values per station.
SELECT src_call, arg_max_null(cpu_temperature, ts) AS cpu_temperature,
       arg_max_null(senders_signal_quality, ts) AS senders_signal_quality,
       arg_max_null(good_senders_signal_quality, ts) AS good_senders_signal_quality
FROM statuses GROUP BY 1
