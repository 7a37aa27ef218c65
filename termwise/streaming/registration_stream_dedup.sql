-- The registration feed landed once per distinct row.
SELECT DISTINCT * FROM registrations
