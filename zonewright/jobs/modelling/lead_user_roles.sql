WITH active AS (SELECT * FROM latest_user WHERE isactive)
SELECT l.id, creator.name AS creator_name, own.name AS owner_name, own.team AS owner_team,
    manager.name AS manager_name, editor.name AS editor_name
FROM latest_lead AS l
JOIN active AS creator ON creator.id = l.createdbyid
LEFT JOIN active AS own ON own.id = l.ownerid
LEFT JOIN active AS manager ON manager.id = own.managerid
LEFT JOIN active AS editor ON editor.id = l.lastmodifiedbyid
