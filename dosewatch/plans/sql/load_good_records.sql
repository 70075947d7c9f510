-- uses: stream_observation_load
SELECT row_number() OVER (ORDER BY delivery_id, line_no) AS id, * EXCLUDE (delivery_id, line_no)
FROM stream_observation_load
