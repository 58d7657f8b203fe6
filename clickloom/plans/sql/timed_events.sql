-- The events whose clock lies in the years 1970 to 9999, with its UTC date.
SELECT *, epoch_ms(eventtime)::DATE AS dt
FROM mall_events
WHERE eventtime >= 0 AND eventtime < epoch_ms(TIMESTAMP '10000-01-01')
