-- The wide events with a plausible clock, with its UTC date and the order they refer to.
SELECT w.*, t.dt, t.properties['order_id'] AS order_id
FROM {{wide_events}} w JOIN {{timed_events}} t USING (msg_id)
