-- uses: uploaded_audio_roles as feed_roles, conformed_rows
SELECT * EXCLUDE (reason) FROM conformed_rows
