-- Each event once, with its UTC date.
SELECT DISTINCT *, (event_time AT TIME ZONE 'UTC')::DATE AS event_day FROM feedback_log
