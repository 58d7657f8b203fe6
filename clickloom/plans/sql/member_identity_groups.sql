WITH RECURSIVE handles AS (
    SELECT DISTINCT id, kind, handle FROM {{member_log}} UNPIVOT (handle FOR kind IN (username, phone))
    WHERE handle <> ''
), links AS (
    SELECT DISTINCT a.id AS one, b.id AS other FROM handles a JOIN handles b USING (kind, handle)
), reach AS (
    SELECT id, id AS reached FROM {{member_log}}
    UNION
    SELECT id, other FROM reach JOIN links ON one = reached
)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
