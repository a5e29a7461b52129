-- The lake's events, but for those of users whose waiting row has no email.
SELECT *
FROM utc_events
WHERE NOT EXISTS (
    SELECT 1 FROM user_loads request
    WHERE request.email IS NULL
      AND translate(trim(request.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(utc_events.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
