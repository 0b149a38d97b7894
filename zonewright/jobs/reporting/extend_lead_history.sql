-- Maintaining the history load by load gives the same periods as rebuilding it.
SELECT * FROM lead_validity_periods
