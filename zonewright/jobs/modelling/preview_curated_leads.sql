SELECT * FROM landing_to_curated_view
