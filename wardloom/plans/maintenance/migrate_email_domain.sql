SELECT * EXCLUDE (moved) REPLACE (if(max(length(moved)) OVER () > 100, email, coalesce(moved, email)) AS email)
FROM (SELECT *, if(ends_with(email, '@example.com'), replace(email, '@example.com', '@hospital-central.org'), NULL) AS moved
      FROM patients)
