WITH compared AS (
    SELECT coalesce(o.id, n.id) AS id,
           CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS action,
           concat_ws(',',
               CASE WHEN o.username IS DISTINCT FROM n.username THEN 'username' END,
               CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END,
               CASE WHEN o.status IS DISTINCT FROM n.status THEN 'status' END,
               CASE WHEN date_trunc('millisecond', o.create_time) IS DISTINCT FROM n.create_time THEN 'create_time' END,
               CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
               CASE WHEN o.birthday IS DISTINCT FROM n.birthday THEN 'birthday' END,
               CASE WHEN o.province IS DISTINCT FROM n.province THEN 'province' END,
               CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
               CASE WHEN o.job IS DISTINCT FROM n.job THEN 'job' END,
               CASE WHEN o.source_type IS DISTINCT FROM n.source_type THEN 'source_type' END) AS differing,
           o.username AS old_username, n.username AS new_username
    FROM members o FULL JOIN {{member_current}} n ON o.id = n.id
)
SELECT id, action, CASE WHEN action = 'update' THEN differing END AS changed_columns, old_username, new_username
FROM compared WHERE action <> 'update' OR differing <> ''
