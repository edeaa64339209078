SELECT * EXCLUDE (date)
FROM {date_members} JOIN {calendar_attributes} ON date = full_date
WHERE year BETWEEN 2015 AND 2026
