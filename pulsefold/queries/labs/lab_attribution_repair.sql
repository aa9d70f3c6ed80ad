-- uses: lab_panel_people, identity_clusters
WITH fits AS (
    SELECT lab_id AS reg_no, cluster_id
    FROM lab_roster r
    LEFT JOIN (FROM people JOIN identity_clusters USING (user_id)) p
        ON lower(trim(p.first_name, ' ')) = lower(trim(r.first_name, ' '))
        AND lower(trim(p.surname, ' '))
            IN (lower(trim(store_surname, ' ')), lower(trim(last_name, ' ')))
        AND trim(p.first_name, ' ') <> '' AND trim(p.surname, ' ') <> ''
),
owned AS (
    SELECT panel_id, reg_no, owner_id
    FROM lab_panels
    LEFT JOIN (
        SELECT reg_no, min(cluster_id) AS owner_id
        FROM fits
        GROUP BY reg_no
        HAVING count(cluster_id) = count(*) AND count(DISTINCT cluster_id) = 1
    ) USING (reg_no)
    WHERE reg_no IS NOT NULL
),
held AS (
    SELECT DISTINCT
        panel_id, user_id, owned.reg_no, owner_id,
        CASE cluster_id = owner_id WHEN true THEN 'keep' WHEN false THEN 'withdraw' ELSE 'review' END
            AS action
    FROM owned
    JOIN lab_panel_people USING (panel_id)
    JOIN identity_clusters USING (user_id)
)
FROM held
UNION ALL
SELECT panel_id, owner_id, reg_no, owner_id, if(owner_id IS NULL, 'review', 'add')
FROM owned
WHERE panel_id NOT IN (SELECT panel_id FROM held WHERE action <> 'withdraw')
