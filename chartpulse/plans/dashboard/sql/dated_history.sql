-- Every row of the history with its leniently read upload date.
SELECT *, {{lenient_upload_date}} AS fecha FROM historical_events
