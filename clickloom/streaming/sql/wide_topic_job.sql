SELECT * FROM {{wide_events}}
