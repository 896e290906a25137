-- Message classes of every position row.
SELECT ts, src_call, dst_call, receiver, receiver_ts,
       NOT starts_with(src_call, 'RND') AS stable,
       dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AS sender,
       dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK', 'OGFLR6', 'OGFLR7') AS sender_plus,
       dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')) AS station,
       dst_call IN ('OGNSDR', 'OGNSXR') AS station_x,
       dst_call = 'APRS' AND NOT starts_with(receiver, 'GLIDERN') AS legacy_sender
FROM positions
