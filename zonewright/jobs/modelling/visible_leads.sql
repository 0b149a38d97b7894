SELECT id, status, ownerid, isdeleted FROM latest_lead WHERE isdeleted IS NOT TRUE
