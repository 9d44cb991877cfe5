WITH RECURSIVE uses AS (
    SELECT DISTINCT userId, nullif(guid, '') AS guid FROM cart_adds WHERE userId <> ''
), links AS (
    SELECT DISTINCT a.userId AS one, b.userId AS other FROM uses a JOIN uses b USING (guid)
), reach AS (
    SELECT userId, userId AS origin FROM uses
    UNION
    SELECT other, origin FROM reach JOIN links ON one = userId WHERE origin < other
), grouped AS (
    SELECT userId, min(origin) AS group_id FROM reach GROUP BY userId
)
SELECT DISTINCT userId, group_id, count(DISTINCT userId) OVER own AS group_users,
       count(DISTINCT guid) OVER own AS group_devices
FROM grouped JOIN uses USING (userId)
WINDOW own AS (PARTITION BY group_id)
