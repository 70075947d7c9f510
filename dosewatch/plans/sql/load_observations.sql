-- uses: accepted_rows, stream_observation_load
SELECT serial AS id, readings.* EXCLUDE (delivery_id, line_no)
FROM accepted_rows JOIN stream_observation_load readings USING (delivery_id, line_no)
WHERE file_name = 'observations.csv'
