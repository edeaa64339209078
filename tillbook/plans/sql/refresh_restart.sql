SELECT * EXCLUDE (step), CASE WHEN status = 'published' THEN if(step < 4, 1, 2) END AS published_by,
    status = 'published' AND step < 4 AS visible_at_stop
FROM {refresh_outcome}
