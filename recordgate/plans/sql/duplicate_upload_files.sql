-- Uploads whose body repeats another's, each with the earliest such upload.
WITH g AS (
  SELECT body, count(*) AS n, arg_min(file_id, (uploaded_at, file_id)) AS original_file_id
  FROM upload_files GROUP BY body HAVING count(*) >= 2
)
SELECT u.file_id, g.original_file_id FROM upload_files u JOIN g ON g.body = u.body
