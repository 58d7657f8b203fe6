-- The snapshot, whose rows have no seq, and each distinct change.
SELECT seq, op, changed_at, id, username, phone, status, date_trunc('millisecond', create_time) AS create_time,
       gender, birthday, province, city, job, source_type
FROM (SELECT 'r' AS op, * FROM members UNION BY NAME SELECT * FROM member_changes)
