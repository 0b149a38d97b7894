SELECT * FROM typed_contacts UNION ALL BY NAME SELECT * FROM completed_contacts
