-- uses: message_bodies
SELECT msg_partition, msg_offset, 'pipeline-updates' AS channel, 'new-status' AS event_name, text AS payload
FROM message_bodies
WHERE topic = 'ad_pipeline_status' AND body IS NOT NULL
